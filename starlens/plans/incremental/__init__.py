"""Incremental load jobs. Each can be safely interrupted and rerun at any point."""
