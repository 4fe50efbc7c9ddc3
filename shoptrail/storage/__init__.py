"""Plain Parquet storage for jobs: scratch space and tables partitioned by task, date or batch."""
