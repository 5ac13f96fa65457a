"""Structured Streaming jobs that update lake tables as rows and files arrive.

Each ``start_...`` function accepts streaming DataFrames from any source, stores its checkpoint in
the lake, and provides exactly-once results across restarts.

Each ``stream_...`` job runs one of these queries on the lake's inbox until all available data is
processed. Every run first adds any new rows from the stored source tables to the inbox.
"""
