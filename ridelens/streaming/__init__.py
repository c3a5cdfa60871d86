"""Streaming jobs that update their results incrementally as files arrive in the input tables.

Rows may arrive arbitrarily late, so no watermark could safely evict an id from state. Jobs that deduplicate
therefore store seen ids in Parquet, partitioned by date, where they use no executor memory and only the
dates in a batch are read. Jobs that count every row use Spark's streaming aggregation.
"""
