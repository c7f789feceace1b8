"""Column-level helpers shared by the reports and the ETL."""
