"""End-to-end batch runs, from the source feeds to the audit log."""
