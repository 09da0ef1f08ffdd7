"""Complete jobs: each takes a Spark session and a folder of landed tables.

A job reads ``<folder>/<table>.parquet`` and returns a DataFrame. Jobs that
write (history, published layers, streams) put their output under the
shared folder named by ``spark.checkpoint.dir``.
"""
