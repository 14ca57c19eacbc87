"""DataFrame-to-DataFrame operators: joins, aggregates, rankings and KPIs.

Operators take and return DataFrames and do no I/O, so they compose into one
Catalyst plan per result table and run unchanged inside ``foreachBatch``.
"""
