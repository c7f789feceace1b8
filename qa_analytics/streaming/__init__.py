"""Structured Streaming jobs: the incremental versions of the reports and the ETL."""
