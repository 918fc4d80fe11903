"""Feed definitions and landing zone readers for the two feeds that a bike-share system publishes.

An external poller saves each response. Each response is read as one *document* row:

``poll_id``      poll identifier; rows with the same ID are duplicate deliveries
``system_id``    the system that was polled
``fetched_at``   poll time, used as the timestamp of all records in the response
``landed_at``    time the response arrived in storage
``http_status``  null if the request timed out
``body``         ``{"data": {"stations": [record, ...]}, ...}`` for a successful poll
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docklens.sources.folders import Folder

DOCUMENT_SCHEMA = """
    poll_id bigint, system_id bigint, fetched_at timestamp_ntz, landed_at timestamp_ntz, http_status int, body string
"""

# These columns uniquely identify a poll and define its chronological order.
POLL_ORDER = ("fetched_at", "poll_id")

# By default, the file stream source ignores files more than a week older than the latest file.
UNLIMITED_FILE_AGE = "36500d"

_HTTP_OK = 200
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Feed:
    """A feed and the declared schema of its station records.

    Arrays are stored as JSON strings regardless of element type, so the declared element type is informational.
    """

    name: str
    landing_name: str
    required_keys: tuple[str, ...]
    core_fields: str
    optional_fields: str

    def core_schema(self) -> StructType:
        """Return the schema of the fields that every system is expected to send."""
        return StructType.fromDDL(self.core_fields)

    def record_schema(self) -> StructType:
        """Return the full record schema, including optional fields that only some systems send."""
        return StructType.fromDDL(f"{self.core_fields}, {self.optional_fields}")


INFO_FEED = Feed(
    name="info",
    landing_name="station_info_feed",
    required_keys=("station_id", "name", "lat", "lon", "capacity"),
    core_fields="""
        station_id string, name string, short_name string, region_id string, lat double, lon double,
        capacity bigint, rental_methods array<string>, station_type string, external_id string,
        eightd_has_key_dispenser boolean, electric_bike_surcharge_waiver boolean
    """,
    optional_fields="""
        has_kiosk boolean, rental_uris struct<app: string, web: string>,
        kiosk struct<staffed: boolean, hours: struct<opens: string, closes: string>>,
        station_services array<struct<service_type: string, description: string>>
    """,
)

STATUS_FEED = Feed(
    name="status",
    landing_name="station_status_feed",
    required_keys=(
        "station_id",
        "num_bikes_available",
        "num_docks_available",
        "is_installed",
        "is_renting",
        "is_returning",
    ),
    core_fields="""
        station_id string, num_bikes_available bigint, num_docks_available bigint, num_bikes_disabled bigint,
        is_installed bigint, is_renting bigint, is_returning bigint, last_reported bigint,
        vehicle_types_available array<struct<vehicle_type_id: string, count: bigint>>
    """,
    optional_fields="is_charging boolean, power struct<source: string, battery_pct: double>",
)

FEEDS = (INFO_FEED, STATUS_FEED)


def read_landing_feed(spark: SparkSession, landing_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's documents from the landing table ``<feed>.parquet``, falling back to the JSON folder ``<feed>``."""
    table_name = f"{feed.landing_name}.parquet"
    if Folder(spark, landing_dir).has(table_name):
        return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{landing_dir}/{table_name}")
    return read_json_files(spark, f"{landing_dir}/{feed.landing_name}")


def read_json_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read one document per poll from files laid out as ``<folder>/<system_id>/<yyyyMMddTHHmmss>.json``.

    Files outside a numeric subfolder default to system 0. Files without a timestamp in their name
    use their modification time. The poll ID is a hash of the path relative to ``folder``.
    """
    # The binaryFile source only opens a file when its content is selected, so key-only queries open no files.
    reader = (spark.readStream if streaming else spark.read).schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.json",
        recursiveFileLookup=True,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    folder_name = folder.rstrip("/").rpartition("/")[2]
    relative_path = F.substring_index("_metadata.file_path", f"/{folder_name}/", -1)
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    landed_at = F.convert_timezone(F.current_timezone(), F.lit("UTC"), modified_at)
    timestamp_str = F.regexp_extract("_metadata.file_name", r"\d{8}T\d{6}", 0)
    filename_ts = F.regexp_replace(
        timestamp_str, r"(....)(..)(..)T(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
    return files_df.select(
        F.xxhash64(relative_path).alias("poll_id"),
        F.coalesce(
            F.regexp_extract(relative_path, r"^(\d+)/", 1).try_cast("bigint"), F.lit(0)
        ).alias("system_id"),
        F.coalesce(filename_ts, landed_at).alias("fetched_at"),
        landed_at.alias("landed_at"),
        F.lit(_HTTP_OK).alias("http_status"),
        F.col("content").cast("string").alias("body"),
    )
