"""Structured Streaming jobs.

The landing, rollup and session jobs accept arbitrarily late corrections and duplicates, so they set
no watermark and store their history in tables, from which each micro-batch reads only the affected
days. The health metrics and alert jobs run on event time: a watermark finalizes their hourly
windows and fires their timeouts, and Spark evicts their state.
"""
