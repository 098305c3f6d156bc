"""Audits of data quality issues in the source tables and their impact on the reports."""
