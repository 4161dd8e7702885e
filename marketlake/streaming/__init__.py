"""Structured Streaming jobs.

Starting a job returns a running query. By default it processes all available input and stops; given
a trigger interval, it keeps running at that interval. Restarting with the same checkpoint resumes
the query, and every sink is idempotent when a batch is replayed.
"""
