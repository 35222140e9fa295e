"""Batch jobs, with one package per subject area.

Each package contains DataFrame transformation modules, a ``queries`` module that runs them on a
data folder, and an ``sql`` folder with equivalent reference queries for the tests.
"""
