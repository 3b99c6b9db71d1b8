"""Runnable jobs and reports: each public function takes ``(spark, root)``.

``root`` is the folder holding the crawl tables as ``<name>.parquet``.  Jobs
that write take their output locations from the session's shared folder
(``spark.checkpoint.dir``) unless told otherwise, and return the written
result as read back.
"""
