"""Sinks: a payload step (a DataFrame, checkable on its own) and a writer.

Writers run on the executors, one connection per task, opened before the
first row and closed after the last.  Clients are passed in as factories
so the same job runs against a live service or a stand-in.
"""
