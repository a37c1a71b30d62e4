"""Named jobs over the landed tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per name (``user_messages``, ``response_batches``, ``stream_progress``),
and returns a DataFrame. Batch jobs return a lazy plan; stream jobs run their
query to the end of the available input and return what their sink holds.
"""
