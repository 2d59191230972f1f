"""Streaming jobs that incrementally update the batch jobs' tables as new Parquet files arrive.

Records can arrive months late and must not be dropped, so there is no watermark. Each micro-batch is aggregated and
merged into a stored table, which keeps Spark's streaming state bounded. The table tracks
its applied batches, so replaying a batch after a restart is idempotent.

Each job returns its table when its `StreamSource` ends. Rerunning with the same `output` resumes from the checkpoint;
partitioning settings, such as `unit`, must not change between runs.
"""
