"""Generic DataFrame transformations, parameterized by column name, with no freight domain logic."""
