"""Structured Streaming versions of the batch jobs.

Each `start_...` function returns the running query. Without `every`, the query processes the
available data and stops; with a trigger interval such as "5 minutes", it keeps running. On restart,
it resumes from its checkpoint in the store.
"""
