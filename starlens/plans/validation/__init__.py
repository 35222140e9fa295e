"""Validation checks and control totals for a star schema."""
