"""Jobs over a data folder: each reads the tables it needs and returns a result.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame; nothing is
collected. The reference SQL in ``plans/sql`` states what each job returns,
for checking against an independent engine.
"""
