"""Listening analytics on Spark.

Validates incoming play, catalogue and listener data, computes daily song
charts, genre KPIs and hourly audience KPIs, and upserts the results into
keyed reporting tables, in batch or incrementally as play files arrive.
"""

__version__ = "0.1.0"
