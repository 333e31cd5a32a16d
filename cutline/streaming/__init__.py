"""Structured Streaming jobs.

Each job streams the files of its source tables, updates an output table with all available data,
and returns that table. Rerun it with the same ``Destination`` to resume from its checkpoint.
Events can arrive arbitrarily late, so no job sets a watermark and late rows are never dropped.
"""
