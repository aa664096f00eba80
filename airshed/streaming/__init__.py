"""Structured Streaming jobs that keep raw tables and layers current.

State lives in the stored tables, not in streaming state stores: each
micro-batch merges its rows into the tables and recomputes the dates they
touch.  So late rows and corrections, however late, replace earlier values
and are never dropped or counted twice, and a replayed micro-batch leaves
the tables unchanged.
"""
