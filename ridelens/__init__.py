"""Ride, review and rating analytics on Apache Spark.

``plans`` and ``streaming`` contain the jobs, which each take a Spark session and a data directory. They are built
from ``functions`` (column expressions), ``operators`` (DataFrame transformations), ``models`` (ML models)
and ``sources`` (readers and writers).
"""
