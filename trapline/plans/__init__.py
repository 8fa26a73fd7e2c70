"""Jobs: each reads the tables of one data folder and returns a DataFrame.

Every job has the signature ``job(spark, root)`` where ``root`` is a folder
holding the tables as ``<name>.parquet``. Jobs that write (ingest, repairs,
exports, streams) put their output under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage.
"""
