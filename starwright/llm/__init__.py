"""Prepare text corpora for training language models: label, filter, deduplicate, mix and pack.

Operators take and return DataFrames. They read only the columns listed in their docstrings, so
extra columns never cause name collisions. Empty input produces empty output. See README.md in
this package for usage and scaling notes.
"""
