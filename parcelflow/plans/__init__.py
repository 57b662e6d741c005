"""Jobs over stored tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
Intermediate and side outputs go to the session's shared checkpoint folder.
"""
