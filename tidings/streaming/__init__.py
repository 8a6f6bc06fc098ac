"""Structured Streaming versions of the incremental jobs.

Streams are read from folders of Parquet files as they arrive.  Outputs are
either a file sink (exactly-once through its metadata log) or keyed tables
updated in ``foreachBatch`` (exactly-once through the table's batch log).
The queries are stateless: each micro-batch is aggregated on its own and
folded into a table partitioned by business day, so state lives on shared
storage rather than in the state store, and no late row is dropped.  Every query keeps its progress in a checkpoint
folder and resumes from it after a stop.
"""
