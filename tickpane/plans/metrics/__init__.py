"""Batch jobs for the window metrics: backfills, variants and corrections."""
