"""Batch jobs that compose operators to update a warehouse and report the results.

Jobs report through ``logging`` and their return values. The current time is passed in as
``now``, so runs are reproducible.
"""
