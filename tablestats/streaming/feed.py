"""Streaming source for a directory of incoming Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablestats.session import scratch_tables
from tablestats.sources.tables import SCHEMAS


@dataclass(frozen=True)
class StreamSource:
    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    """Trigger interval, such as "1 minute". If set, the stream runs until stopped; otherwise it ends once caught up."""

    def drain(
        self,
        spark: SparkSession,
        table_name: str,
        output: str,
        process_batch: Callable[[DataFrame, int], None],
        aggregate: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Read new files with the table's declared schema and call `process_batch` with each micro-batch and its ID.

        With a stateful `aggregate`, `process_batch` receives the updated aggregate rows instead of the input rows.
        """

        def materialize_and_process(updates_df: DataFrame, batch_id: int) -> None:
            # Spark only commits state for evaluated batches, so materialize even those that `process_batch` skips.
            with scratch_tables(updates_df.sparkSession) as materialize:
                process_batch(materialize(updates_df), batch_id)

        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        stream_df = reader.parquet(self.folder)
        if aggregate is None:
            writer = stream_df.writeStream.foreachBatch(process_batch)
        else:
            writer = (
                aggregate(stream_df)
                .writeStream.outputMode("update")
                .foreachBatch(materialize_and_process)
            )
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        writer.option(
            "checkpointLocation", f"{output}/progress"
        ).start().awaitTermination()
