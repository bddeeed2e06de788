"""Estimates from sketches and samples."""
