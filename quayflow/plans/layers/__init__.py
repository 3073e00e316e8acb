"""The medallion pipeline: raw tables to bronze copies, clean silver records and gold KPI tables."""
