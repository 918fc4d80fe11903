"""Test streaming jobs with arrival orders that a chronological replay never produces. Each delivery restarts the job."""

import functools
import queue
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from docklens.sources.tables import DailyTable
from docklens.streaming import incidents, loads
from docklens.streaming.live import LiveMarts
from docklens.streaming.runner import ParquetFileStream, keep_up, stream_table
from tests.builders import at, body, document, documents, make_poll, status_rows, values


@pytest.fixture
def inbox(tmp_path):
    return lambda job: ParquetFileStream(job, str(tmp_path / "stream"))


def delete_last_commit(stream: ParquetFileStream) -> None:
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    commits_dir = Path(stream.checkpoint, "commits")
    last_batch_id = max(
        path.name for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (commits_dir / last_batch_id, commits_dir / f".{last_batch_id}.crc"):
        path.unlink(missing_ok=True)


def test_late_and_duplicate_documents_are_ingested_exactly_once(storage, inbox):
    stream = inbox(lambda df: loads.ingest_status(df, storage.status, storage.rejects))
    # Synthetic responses: one valid and one truncated.
    valid = document(1, at("09:00", day=9), body({"station_id": "a"}))
    truncated = document(2, at("09:00"), '{"data')
    stream.deliver(documents(valid, valid, truncated))
    delete_last_commit(stream)
    stream.deliver(
        documents(valid, truncated, document(3, at("01:00"), body({"station_id": "b"})))
    )
    assert values(storage.status.read(), "station_id", "vehicle_types_available") == [
        ("a", ""),
        ("b", ""),
    ]
    assert values(storage.rejects.read(), "poll_id", "reason") == [(2, "malformed")]


def test_deduplicates_across_batches_and_keeps_restaged_rows(storage, inbox):
    stream = inbox(lambda df: loads.deduplicate_status(df, storage.status))
    original = make_poll(at("01:00"), bikes=1)
    restaged = make_poll(at("01:00"), bikes=2)
    stream.deliver(
        status_rows(original, original, make_poll(at("01:00", day=30), bikes=3))
    )
    stream.deliver(status_rows(original, restaged))
    assert values(storage.status.read(), "num_bikes_available") == [1, 2, 3]


def test_running_stream_reads_rows_appended_to_initially_empty_table(
    spark, storage, tmp_path
):
    storage.status.append(status_rows())
    batches = queue.Queue()
    writer = storage.status.stream().writeStream.foreachBatch(
        lambda df, _: batches.put(values(df, "station_id"))
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            keep_up, writer, str(tmp_path / "checkpoint"), every_seconds=1
        )
        try:
            for station in "ab":
                storage.status.append(
                    status_rows(make_poll(at("01:00"), station=station))
                )
                assert batches.get(timeout=120) == [station]
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()


def test_late_row_merges_stockout_sessions_across_midnight(spark, tmp_path, inbox):
    spans = DailyTable(spark, str(tmp_path / "pieces"), ["station_id"], time="first_at")
    stream = inbox(lambda df: incidents.track_stockouts(df, spans))
    times = (at("23:00"), at("02:00", day=1), at("03:30:00.000001", day=1))
    stream.deliver(
        status_rows(
            *(make_poll(time, bikes=0) for time in times),
            make_poll(at("23:30"), bikes=3),
        )
    )
    assert incidents.stockout_sessions(spans.read()).count() == 3
    delete_last_commit(stream)
    stream.deliver(status_rows(make_poll(at("00:30", day=1), bikes=0)))
    assert values(incidents.stockout_sessions(spans.read())) == [
        ("1", *times[:2], 3),
        ("1", times[2], times[2], 1),
    ]


def test_closed_alerts_from_earlier_days_are_not_rewritten(storage, inbox):
    alerts = LiveMarts(storage).alerts
    stream = inbox(lambda df: incidents.track_silences(df, alerts))
    stream.deliver(status_rows(make_poll(at("01:00")), make_poll(at("23:00"))))
    initial_files = set(alerts.closed.read().inputFiles())
    stream.deliver(
        status_rows(make_poll(at("02:00", day=1)), make_poll(at("05:00:01", day=1)))
    )
    delete_last_commit(stream)
    stream.deliver(status_rows(make_poll(at("05:00:01", day=9))))
    assert initial_files < set(alerts.closed.read().inputFiles())
    assert values(alerts.read(), "last_seen_at", "silent_seconds") == [
        (at("01:00"), 22 * 3600),
        (at("02:00", day=1), 3 * 3600 + 1),
        (at("05:00:01", day=1), 8 * 86400),
    ]


def test_multi_file_feed_is_read_in_place_and_preserves_extra_fields(
    spark, storage, tmp_path, configure
):
    configure("spark.docklens.batchBytes", "1")
    feed_path = str(tmp_path / "feed")
    files_per_batch = []
    for poll_id in range(4):
        feed_document = document(
            poll_id,
            at("01:00"),
            body({"station_id": "a", f"key{poll_id % 2}": poll_id}),
        )
        documents(feed_document).coalesce(1).write.mode("append").parquet(feed_path)

    def capture_input_files(df):
        files_df = df.selectExpr("_metadata.file_path")
        return files_df.writeStream.foreachBatch(
            lambda batch, _: files_per_batch.append(values(batch, "file_path"))
        )

    stream_table(spark, feed_path, documents().schema, "landed_at", capture_input_files)
    assert [[feed_path in file for file in batch] for batch in files_per_batch] == [
        [True]
    ] * 4
    configure("spark.docklens.batchBytes", "1000000")
    ingest = functools.partial(
        loads.ingest_status, target=storage.status, rejects=storage.rejects
    )
    stream_table(spark, feed_path, documents().schema, "landed_at", ingest)
    assert values(
        storage.status.read().selectExpr("concat_ws('', key0, key1) AS kept"), "kept"
    ) == list("0123")


def test_late_rows_retract_and_shorten_silence_alerts(storage, inbox):
    alerts = LiveMarts(storage).alerts
    stream = inbox(lambda df: incidents.track_silences(df, alerts))
    stream.deliver(
        status_rows(
            make_poll(at("00:00")),
            make_poll(at("06:00")),
            make_poll(at("00:00"), station="2"),
        )
    )
    assert values(alerts.read()) == [
        ("1", at("00:00"), at("06:00"), 21600),
        ("2", at("00:00"), None, 21600),
    ]
    stream.deliver(
        status_rows(
            make_poll(at("03:00")), make_poll(at("02:00"), None, None, station="2")
        )
    )
    assert values(alerts.read()) == [("2", at("02:00"), None, 14400)]
