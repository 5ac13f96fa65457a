"""Idempotent incremental loads that apply source batches to stored tables."""
