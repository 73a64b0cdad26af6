"""Streaming and incremental versions of the jobs.

Landed files are consumed with Structured Streaming (``foreachBatch`` with an
``availableNow`` trigger and a checkpoint); results are kept in append-only
versioned tables that are resolved when read.
"""
