"""Incremental table updates from streams of ratings, shop lines and reviews.

Each function takes a streaming DataFrame and a directory for its tables and checkpoint, and returns a
``DataStreamWriter``. Start it with any trigger, or pass it to ``run_available_now``. When restarted with
the same directory, the query resumes from its checkpoint. Static DataFrame arguments are re-evaluated
for every micro-batch, so pass materialized tables.
"""
