"""Data profiling and quality analysis of raw exports before loading."""
