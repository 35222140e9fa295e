"""Cleaning and type conversion of raw exports, with an audit of all removed rows."""
