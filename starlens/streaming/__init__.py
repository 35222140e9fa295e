"""Structured Streaming jobs that incrementally update stored tables.

The jobs accept arbitrarily late data, so they use no watermarks. Results are independent of arrival
order and micro-batch boundaries.
"""
