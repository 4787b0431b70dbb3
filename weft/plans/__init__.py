"""Complete jobs.  Each module holds DataFrame-level functions and, for each
job, a query function of ``(spark, data_dir)`` that reads the input tables
from ``data_dir`` (``<table>.parquet``) and returns the result DataFrame."""
