"""Runnable jobs and reports: each public function takes ``(spark, folder)``.

``folder`` holds the landed tables as ``<name>.parquet``.  Functions return a lazy DataFrame with
flat, documented columns; jobs that must persist results write them below the session's shared
checkpoint folder and return the written table.
"""
