"""Data quality audits of the marts, and reports on their results."""
