"""End-to-end jobs.  Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the feed's tables as
``{name}.parquet``.  Jobs that write (landing, streams, marts) put their
tables under a fresh folder of the session's checkpoint root and return what
they wrote, read back.
"""
