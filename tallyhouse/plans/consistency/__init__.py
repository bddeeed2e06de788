"""Source-to-target consistency: extracts, reconciliation and repair."""
