"""Build a Spark session with the settings that the jobs are tuned for.

These settings only affect performance; the jobs give the same results on any session.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A size threshold above which jobs change strategy. Set ``key`` in the session config to override the default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured limit, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast table, and maximum rows of one key for a single task.
BROADCAST_BYTES = Limit("spark.docklens.broadcastBytes", 64 << 20)
ROWS_PER_TASK = Limit("spark.docklens.rowsPerTask", 500_000)
# Maximum Parquet split size for tasks that hold all their rows in memory, where they are many times larger than on disk.
SPLIT_BYTES = Limit("spark.docklens.splitBytes", 16 << 20)

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Together these let successive runs and micro-batches reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_LOCAL_MODE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Lets a file of a few megabytes be split across all cores.
    "spark.sql.files.openCostInBytes": "256k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("docklens").config(map=_DEFAULT_SETTINGS)
    if master is not None:
        builder = builder.master(master)
        if is_local_master(master):
            builder = builder.config(map=_LOCAL_MODE_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local_master(master: str) -> bool:
    """Return whether a master URL selects local mode, where all tasks run in one process."""
    return master == "local" or master.startswith("local[")
