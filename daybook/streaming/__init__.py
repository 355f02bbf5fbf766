"""Structured Streaming versions of the jobs.

Functions here return a ``DataStreamWriter``. The caller chooses the trigger, sets a
``checkpointLocation`` on shared storage and starts the query. A query restarted from the same
checkpoint resumes where it stopped, even if fields have been added.
"""
