"""Named queries that run the batch jobs on a data directory, using scratch storage, and return the stored results."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docklens.functions.clock import truncate_to_hour, timestamp_ntz_literal
from docklens.functions.columns import quoted, sum_or_zero
from docklens.operators.nested import encode_nested, flatten, is_nested
from docklens.plans import history
from docklens.plans.backfill import DateRange, backfill_fact
from docklens.plans.catalog import DIMENSION, FACT, REPORT
from docklens.plans.gate import GateReport, check_models, build_gate_log
from docklens.plans.hourly import Step, run_hourly
from docklens.plans.ingest import stage_info, stage_status
from docklens.plans.loads import WriteMode, load_table
from docklens.plans.marts import (
    ReprocessMode,
    Sources,
    build_dimension,
    build_fact,
    build_marts,
    build_report_from_sources,
    refresh_fact,
)
from docklens.plans.models import (
    FACT_COLUMNS,
    STATION_COLUMNS,
    build_hourly_fact,
    build_station_dimension,
    build_station_report,
)
from docklens.plans.replay import (
    FIRST_LANDING_CUTOFF,
    FIRST_RUN_LATE_DAYS,
    STAGING_RUN_CUTOFFS,
    replay_staging_runs,
)
from docklens.plans.storage import INFO_TABLE, STATUS_TABLE, Storage
from docklens.plans.totals import merge_new_status
from docklens.runtime import (
    reliable_checkpoint,
    run_concurrently,
    create_small_dataframe,
    spread,
)
from docklens.sources.datasets import read_info, read_info_history, read_status
from docklens.sources.documents import set_aside, select_staged_records
from docklens.sources.feeds import INFO_FEED, STATUS_FEED, read_landing_feed
from docklens.sources.tables import Table, empty_dataframe

_LINEAGE_COLUMNS = ("system_id", "poll_id", "list_index")


def hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job once over all landed documents and return the station report."""
    storage = Storage.scratch(spark)
    run_hourly(spark, data_dir, storage.root)
    return storage.report.read()


def hourly_run_successive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station report after two hourly runs, the second processing only newly landed documents."""
    return _run_hourly_twice(spark, data_dir).report.read()


def hourly_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly row counts for each layer after interrupting and restarting the hourly job twice."""
    storage = Storage.scratch(spark)
    for stop_after in (Step.STAGING, Step.WAREHOUSE, None):
        run_hourly(spark, data_dir, storage.root, stop_after=stop_after)

    poll_hour = truncate_to_hour("fetched_at").alias("hour_ts")
    layers = {
        "staged_rows": select_staged_records(storage.staged_status.read()).select(
            poll_hour
        ),
        "warehouse_rows": (
            storage.status.read().select(poll_hour) if storage.status.exists() else None
        ),
        "fact_rows": storage.fact.read().select("hour_ts"),
        "report_rows": storage.report.read().select("hour_ts", "available_bikes"),
    }
    labelled_dfs = (
        df.withColumn("layer", F.lit(layer))
        for layer, df in layers.items()
        if df is not None
    )
    all_layers = functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
    return all_layers.groupBy("hour_ts").agg(
        *(F.count_if(F.col("layer") == layer).alias(layer) for layer in layers),
        sum_or_zero("available_bikes").alias("bikes_total"),
    )


def _run_hourly_twice(spark: SparkSession, data_dir: str) -> Storage:
    storage = Storage.scratch(spark)
    run_hourly(spark, data_dir, storage.root, landed_until=FIRST_LANDING_CUTOFF)
    run_hourly(spark, data_dir, storage.root)
    return storage


def ingest_station_info_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the records from each system's latest valid station information document."""
    staging = Storage.scratch(spark).staged_info
    stage_info(
        read_landing_feed(spark, data_dir, INFO_FEED), staging, discover_keys=False
    )
    return select_staged_records(staging.read()).select(
        *_LINEAGE_COLUMNS, *STATION_COLUMNS
    )


def ingest_station_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the records from all valid status documents, with their poll timestamps."""
    staging = Storage.scratch(spark).staged_status
    stage_status(
        read_landing_feed(spark, data_dir, STATUS_FEED), staging, discover_keys=False
    )
    return select_staged_records(staging.read()).select(
        *_LINEAGE_COLUMNS, *STATUS_FEED.core_schema().names, "fetched_at"
    )


def ingest_status_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status documents and records rejected during staging, with their rejection reasons."""
    staging = Storage.scratch(spark).staged_status
    stage_status(
        read_landing_feed(spark, data_dir, STATUS_FEED), staging, discover_keys=False
    )
    return set_aside(staging.read()).drop("content")


def status_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged status records after two loads that evolve the table schema to include new keys."""
    staging = Storage.scratch(spark).staged_status
    documents = read_landing_feed(spark, data_dir, STATUS_FEED)
    first_batch = documents.filter(
        F.col("landed_at") <= timestamp_ntz_literal(FIRST_LANDING_CUTOFF)
    )
    for load_no, snapshot in enumerate((first_batch, documents), start=1):
        stage_status(snapshot, staging, typed=True, load_no=load_no)

    optional_df = flatten(empty_dataframe(spark, STATUS_FEED.optional_fields))
    full_schema_df = select_staged_records(staging.read()).unionByName(
        optional_df, allowMissingColumns=True
    )
    return full_schema_df.select(
        "poll_id",
        "list_index",
        "station_id",
        "load_no",
        "num_docks_available",
        *map(_alias_with_underscores, optional_df.columns),
    )


def _alias_with_underscores(name: str) -> Column:
    return F.col(quoted(name)).alias(name.replace(".", "_"))


def load_station_info_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse information table after two full loads and a no-op load from an empty source."""
    storage = Storage.scratch(spark)
    listings = read_info(spark, data_dir)
    for source in (listings, listings, empty_dataframe(spark, listings.schema)):
        load_table(storage, source, INFO_TABLE)
    return storage.info.read() if storage.info.exists() else listings


def load_station_status_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse status table after each replayed run appends the rows past its high-water mark."""
    storage = Storage.scratch(spark)
    status = read_status(spark, data_dir)
    for snapshot in replay_staging_runs(status):
        load_table(storage, snapshot, STATUS_TABLE)
    return storage.status.read() if storage.status.exists() else status


def load_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-water marks, rows loaded and late rows skipped for each replayed status load and one rerun."""
    storage = Storage.scratch(spark)
    status = read_status(spark, data_dir)
    log, previous_count = [], 0
    for run_no, snapshot in enumerate([*replay_staging_runs(status), status], start=1):
        load, row_count = run_concurrently(
            spark,
            functools.partial(load_table, storage, snapshot, STATUS_TABLE),
            snapshot.count,
        )
        rows_skipped = row_count - previous_count - load.rows_loaded
        log.append(
            (
                run_no,
                row_count,
                load.mark_before,
                load.mark_after,
                load.rows_loaded,
                rows_skipped,
                load.outcome,
            )
        )
        previous_count = row_count
    return create_small_dataframe(
        spark,
        log,
        "run_no int, rows_visible bigint, mark_before timestamp_ntz, mark_after timestamp_ntz, "
        "rows_loaded bigint, rows_skipped bigint, outcome string",
    )


def load_table_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log of loads dispatched to the full, incremental or generic loader by target table name."""
    storage = Storage.scratch(spark)
    listings = read_info(spark, data_dir)
    status = read_status(spark, data_dir)
    calls = [
        (listings, "RAW_STATION_INFO", WriteMode.APPEND),
        (listings, "RAW_STATION_INFO", WriteMode.APPEND),
        (status, "Raw_Station_Status", WriteMode.REPLACE),
        (status, "Raw_Station_Status", WriteMode.REPLACE),
        (listings, "info_archive", WriteMode.REPLACE),
        (listings, "info_archive", WriteMode.APPEND),
        (listings, "info_archive", WriteMode.REPLACE),
        (empty_dataframe(spark, listings.schema), "info_archive", WriteMode.REPLACE),
    ]
    log = []
    for call_no, (source, name, mode) in enumerate(calls, start=1):
        load = load_table(storage, source, name, mode)
        target = storage.table("warehouse", name)
        log.append(
            (
                call_no,
                load.loader,
                load.rows_loaded,
                target.read().count() if target.exists() else 0,
            )
        )
    return create_small_dataframe(
        spark, log, "call_no int, loader string, rows_loaded bigint, target_rows bigint"
    )


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension: one row per station, from its most recently inserted listing."""
    storage = Storage.scratch(spark)
    build_dimension(storage, read_info(spark, data_dir))
    return storage.dimension.read()


def fct_station_status_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full hourly fact table: mean bikes and docks per station and hour."""
    storage = Storage.scratch(spark)
    build_fact(storage, read_status(spark, data_dir))
    return storage.fact.read()


def rpt_station_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full station report: occupancy, health class and map colour per station-hour."""
    table = Storage.scratch(spark).report
    build_report_from_sources(
        table, Sources(read_info(spark, data_dir), read_status(spark, data_dir))
    )
    return table.read()


def marts_build_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and station counts per model after a dimension-only, a fact-only and a full build."""
    storage = Storage.scratch(spark)
    sources = Sources(read_info(spark, data_dir), read_status(spark, data_dir))

    def count_rows_and_stations(table: Table) -> tuple[int | None, int | None]:
        if not table.exists():
            return None, None
        return table.read().agg(F.count("*"), F.count_distinct("station_id")).first()

    log = []
    for build_no, selection in enumerate(
        ([DIMENSION.name], [FACT.name], None), start=1
    ):
        built_models = build_marts(storage, sources, selection)
        sizes = run_concurrently(
            spark,
            *(
                functools.partial(count_rows_and_stations, table)
                for table in storage.models.values()
            ),
        )
        for model, counts in zip(storage.models, sizes, strict=True):
            log.append((build_no, model.name, model.name in built_models, *counts))
    return create_small_dataframe(
        spark,
        log,
        "build_no int, model string, selected boolean, stored_rows bigint, stored_stations bigint",
    )


def marts_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality gate results for builds with and without a deduplicated station dimension."""
    listings = read_info(spark, data_dir)
    fact = reliable_checkpoint(build_hourly_fact(read_status(spark, data_dir)))
    dimensions = {
        "deduplicated": build_station_dimension(listings),
        "unmerged": listings.select(*STATION_COLUMNS),
    }
    builds = [
        {DIMENSION: dimension, REPORT: build_station_report(fact, dimension)}
        for dimension in dimensions.values()
    ]
    fact_gate, *build_gates = run_concurrently(
        spark,
        *(
            functools.partial(check_models, models)
            for models in ({FACT: fact}, *builds)
        ),
    )
    gates = {
        name: GateReport(fact_gate.results + gate.results)
        for name, gate in zip(dimensions, build_gates, strict=True)
    }
    return build_gate_log(spark, gates, "build string")


def fct_hourly_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly fact table after each replayed run aggregates the rows past its latest hour."""
    return _replay_fact_builds(read_status(spark, data_dir)).fact.read()


def fct_full_refresh_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-hours that a full refresh adds or corrects in the incrementally built fact table."""
    status = read_status(spark, data_dir)
    return refresh_fact(_replay_fact_builds(status), status)


def fct_backfill_days(
    spark: SparkSession, data_dir: str, days: DateRange = FIRST_RUN_LATE_DAYS
) -> DataFrame:
    """Return the incrementally built fact table after backfilling a date range to include late-arriving rows."""
    status = read_status(spark, data_dir)
    storage = _replay_fact_builds(status)
    backfill_fact(storage, status, days)
    return storage.fact.read()


def _replay_fact_builds(status: DataFrame) -> Storage:
    storage = Storage.scratch(status.sparkSession)
    for snapshot in replay_staging_runs(status):
        build_fact(storage, snapshot)
    return storage


def rpt_metrics_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report after each replayed run adds new hours, using the station listing as of its cutoff."""
    storage = Storage.scratch(spark)
    info_history = read_info_history(spark, data_dir)
    for cutoff, snapshot in zip(
        STAGING_RUN_CUTOFFS,
        replay_staging_runs(read_status(spark, data_dir)),
        strict=True,
    ):
        build_marts(
            storage, Sources(history.get_listing_as_of(info_history, cutoff), snapshot)
        )
    return storage.report.read()


def marts_incremental_whole_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report after each replayed run fully reprocesses the latest stored hour."""
    storage = Storage.scratch(spark)
    listings = read_info(spark, data_dir)
    for snapshot in replay_staging_runs(read_status(spark, data_dir)):
        build_marts(
            storage, Sources(listings, snapshot), reprocess=ReprocessMode.WHOLE_HOUR
        )
    return storage.report.read()


def fct_late_row_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly fact table after each replayed run merges all new rows, including late arrivals."""
    storage = Storage.scratch(spark)
    fact = storage.hour_table("marts", "station_hour_totals")
    for snapshot in replay_staging_runs(read_status(spark, data_dir)):
        merge_new_status(
            snapshot, fact, storage.path("progress", "station_hour_totals")
        )
    return fact.read().select(
        *FACT_COLUMNS,
        "source_rows",
        F.col("first_batch").cast("int").alias("first_run"),
        F.col("last_batch").cast("int").alias("last_run"),
    )


def rpt_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report using each station's point-in-time name and capacity for every hour."""
    return history.build_point_in_time_report(
        build_hourly_fact(read_status(spark, data_dir)),
        read_info_history(spark, data_dir),
    )


def dim_station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 station dimension, with a validity period for each version."""
    table = Storage.scratch(spark).table(
        "marts", "dim_station_versions", ("station_id", "version_no")
    )
    table.replace(history.build_station_versions(read_info_history(spark, data_dir)))
    return table.read()


def station_info_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations added, removed or changed between consecutive listing snapshots."""
    return history.detect_listing_changes(read_info_history(spark, data_dir))


def flatten_station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing history to a flattened table and read back its formerly nested fields."""
    table = Storage.scratch(spark).table("staging", "flat_station_info_history")
    table.replace(flatten(read_info_history(spark, data_dir)))
    flattened = table.read()
    return flattened.select(
        "record_id",
        "station_id",
        "snapshot_at",
        *(_alias_with_underscores(name) for name in flattened.columns if "." in name),
        F.array_size("station_services").alias("service_count"),
    )


def encode_nested_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the listing history's array and struct columns to JSON strings, as stored in flat tables."""
    info_history = read_info_history(spark, data_dir)
    nested_columns = [
        field.name for field in info_history.schema if is_nested(field.dataType)
    ]
    return encode_nested(
        spread(
            info_history.select("record_id", "station_id", "capacity", *nested_columns),
            "record_id",
        )
    )
