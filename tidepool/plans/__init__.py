"""Runnable jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``.  Jobs that write
(sinks, streams) put their output under the session's checkpoint folder.
"""
