"""Ready-made jobs over the logging tables, one function per job.

Every job function takes ``(spark, base_dir)``: ``base_dir`` is the folder that
holds the input tables as ``<name>.parquet``. Jobs that write through the sink
write to a fresh folder below ``spark.checkpoint.dir`` and return what they
wrote, read back from the committed log files.
"""
