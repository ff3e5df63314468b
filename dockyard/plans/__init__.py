"""End-to-end jobs.  Each module offers DataFrame-level functions plus job
functions of ``(spark, data_dir)`` that read the raw Parquet tables."""
