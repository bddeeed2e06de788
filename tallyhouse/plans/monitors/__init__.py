"""Monitoring jobs for source feeds and for rows dropped by loads and joins."""
