"""Warehouse pipelines: ingest CSVs into Bronze, clean them into Silver, build and publish Gold."""
