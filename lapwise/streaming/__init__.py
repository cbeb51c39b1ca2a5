"""Structured Streaming jobs that keep tables up to date during a race weekend.

Each ``start_*`` function takes a streaming DataFrame and returns the running query. The matching
``stream_*`` job processes all available files in a data directory, stops, and returns the output
table. Rerunning it with the same ``out_dir`` resumes from its checkpoint.
"""
