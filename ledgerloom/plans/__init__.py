"""Jobs: each public function takes ``(spark, folder)`` and returns the result DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. The DataFrame-level
logic lives beside each job so it can be reused on streams and other sources.
"""
