"""Data quality: input validation, auditing of dropped rows, and reconciliation between layers."""
