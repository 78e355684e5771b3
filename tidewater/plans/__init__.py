"""Named jobs.  Each is a function ``(spark, data_dir) -> DataFrame`` over the workload's tables."""
