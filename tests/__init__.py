"""Tests for the starlens library."""
