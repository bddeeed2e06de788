"""Generic DataFrame transformations that never process an unbounded group in a single task."""
