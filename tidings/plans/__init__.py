"""The jobs.  Each public query function takes ``(spark, data_root, ...)``
where ``data_root`` is the folder holding the project's tables as
``<name>.parquet``; the frame-level functions beside them take DataFrames."""
