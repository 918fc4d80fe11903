"""Run streaming jobs indefinitely or until caught up, and replay static tables through them."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from docklens.functions.clock import timestamp_ntz_literal
from docklens.runtime import configured, new_workspace, small_splits
from docklens.session import ROWS_PER_TASK, Limit
from docklens.sources.feeds import UNLIMITED_FILE_AGE

Job = Callable[[DataFrame], DataStreamWriter]

# Number of deliveries a static table is split into for replay. The job restarts for each one.
DEFAULT_NUM_DELIVERIES = 3

# Maximum input file bytes per micro-batch. Larger deliveries are split into multiple batches.
BATCH_BYTES = Limit("spark.docklens.batchBytes", 64 << 30)

_STATE_STORE_CONF = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def large_state(spark: SparkSession, expected_rows: int) -> Iterator[None]:
    """Use RocksDB state, with partitions sized for ``expected_rows``, for jobs first started in this context.

    Spark's default state store keeps all state on the executor heap. The checkpoint persists both settings.
    """
    num_partitions = max(
        math.ceil(expected_rows / ROWS_PER_TASK.of(spark) / 2),
        spark.sparkContext.defaultParallelism,
    )
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        f"{_STATE_STORE_CONF}.providerClass": _ROCKSDB_PROVIDER,
        # Tracking the row count would require a read before every write.
        f"{_STATE_STORE_CONF}.rocksdb.trackTotalNumberOfRows": "false",
        f"{_STATE_STORE_CONF}.rocksdb.boundedMemoryUsage": "true",
    }
    with configured(spark, settings), small_splits(spark):
        yield


def keep_up(writer: DataStreamWriter, checkpoint: str, every_seconds: int) -> None:
    """Run the query with a processing-time trigger until the application is stopped."""
    triggered_writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    triggered_writer.option("checkpointLocation", checkpoint).start().awaitTermination()


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data that has arrived since the checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


class ParquetFileStream:
    """A Parquet source directory and the checkpoint of the streaming job that reads it."""

    def __init__(self, job: Job, workspace: str) -> None:
        self._job = job
        self.folder = f"{workspace}/inbox"
        self.checkpoint = f"{workspace}/checkpoint"

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the source directory, then run the job from its checkpoint until caught up."""
        df.write.mode("append").parquet(self.folder)
        run_available_now(
            self._job(_files(df.sparkSession, self.folder, df.schema)), self.checkpoint
        )


def replay(
    df: DataFrame,
    arrival_column: str,
    job: Job,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay a table through a job in ``arrival_column`` order, restarting the job for each delivery."""
    min_arrival, max_arrival = df.agg(
        F.min(arrival_column), F.max(arrival_column)
    ).first()
    stream = ParquetFileStream(job, new_workspace(df.sparkSession, "stream"))
    for delivery in range(1, num_deliveries if min_arrival is not None else 0):
        has_arrived = F.col(arrival_column) <= timestamp_ntz_literal(
            min_arrival + (max_arrival - min_arrival) * delivery / num_deliveries
        )
        stream.deliver(df.filter(has_arrived))
        df = df.filter(~has_arrived)
    stream.deliver(df)


def stream_table(
    spark: SparkSession, path: str, schema: StructType, arrival_column: str, job: Job
) -> None:
    """Stream a Parquet table through an order-independent job, restarting the job for each delivery.

    Files are read in place: the first file, then the second, then all remaining files. Only a
    single-file table is copied, by :func:`replay`, because a file cannot be split across batches.
    """
    df = spark.read.schema(schema).parquet(path)
    file_patterns = sorted(
        re.sub(r"\W", r"\\\g<0>", unquote(file.rpartition("/")[2]))
        for file in df.inputFiles()
    )
    if len(file_patterns) < 2:
        replay(df, arrival_column, job)
        return
    checkpoint = new_workspace(spark, "checkpoint")
    for pattern in [
        *file_patterns[: min(DEFAULT_NUM_DELIVERIES, len(file_patterns)) - 1],
        "*",
    ]:
        run_available_now(job(_files(spark, path, schema, pattern)), checkpoint)


def _files(
    spark: SparkSession, path: str, schema: StructType, pattern: str = "*"
) -> DataFrame:
    reader = spark.readStream.options(
        maxBytesPerTrigger=BATCH_BYTES.of(spark), maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(schema).parquet(path, pathGlobFilter=pattern)
