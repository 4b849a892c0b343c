"""Runnable jobs.  Each ``run_*`` function takes (spark, tables_dir), reads the
base tables from that folder, runs one job end to end and returns its result
as a DataFrame.  Jobs that maintain tables write them under the session's
shared folder (``spark.checkpoint.dir``) and return what they read back."""
