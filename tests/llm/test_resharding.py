import itertools
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docklens.llm.min_cost_flow import min_cost_flow
from docklens.llm.queries import balanced_shards
from docklens.llm.resharding import ShardLayout, Transfer, plan_transfers, reshard
from docklens.llm.tables import read_table
from docklens.session import BROADCAST_BYTES, ROWS_PER_TASK
from tests.llm.corpora import make_df, preserves_clashing_columns, with_clashing_columns


def write_document_files(spark, directory, row_counts):
    """Write Parquet files of documents that count as 100 bytes each and return their shard layout."""
    directory.mkdir()
    for i, row_count in enumerate(row_counts):
        ids = range(10_000 * i, 10_000 * i + row_count)
        pq.write_table(
            pa.table({"doc_id": ids, "text": ["x" * 92] * row_count}),
            directory / f"part {i}[a].parquet",
        )
    return ShardLayout.of_table(spark, str(directory))


def has_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    return all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("seed", range(10))
def test_min_cost_flow_matches_brute_force_assignment(seed):
    rng = random.Random(seed)
    costs = {(worker, job): rng.randrange(9) for worker in "abcde" for job in range(5)}
    arcs = [(*pair, 1, cost) for pair, cost in costs.items()]
    arcs += [("from", worker, 1, 0) for worker in "abcde"] + [
        (job, "to", 1, 0) for job in range(5)
    ]
    flows = min_cost_flow(arcs, "from", "to")
    min_cost = min(
        sum(costs[pair] for pair in zip("abcde", jobs))
        for jobs in itertools.permutations(range(5))
    )
    assert (sum(flows[-5:]), sum(flow * arc[3] for flow, arc in zip(flows, arcs))) == (
        5,
        min_cost,
    )


@pytest.mark.parametrize(("old", "new"), [(7, 10), (10, 3), (1, 24), (3_000, 4_000)])
def test_transfers_move_only_excess_bytes(old, new):
    rng = random.Random(old)
    sizes = {shard: new * rng.randrange(1, 1_000) for shard in range(old)}
    capacity = sum(sizes.values()) // new
    transfers = plan_transfers(sizes, [1] * new, lambda shard: shard % 3)
    bytes_by_target = Counter()
    for transfer in transfers:
        bytes_by_target[transfer.target] += transfer.size
    assert bytes_by_target == dict.fromkeys(range(new), capacity)
    excess_bytes = sum(
        max(size - capacity * (shard < new), 0) for shard, size in sizes.items()
    )
    assert (
        sum(
            transfer.size
            for transfer in transfers
            if transfer.source != transfer.target
        )
        == excess_bytes
    )


def test_transfers_prefer_same_zone():
    transfers = plan_transfers(
        {0: 20, 1: 20}, [1, 1, 1, 1], {0: "east", 1: "west", 2: "west", 3: "east"}.get
    )
    assert transfers == [
        Transfer(0, 0, 10),
        Transfer(0, 3, 10),
        Transfer(1, 1, 10),
        Transfer(1, 2, 10),
    ]


def test_rewrites_only_files_with_outgoing_blocks(spark, tmp_path):
    old_layout = write_document_files(spark, tmp_path / "old", [100, 500, 200])
    new_layout = reshard(spark, old_layout, [1, 1, 1, 1], str(tmp_path / "new"))
    assert set(new_layout.files) & set(old_layout.files) == {
        old_layout.files[0],
        old_layout.files[2],
    }
    rows = new_layout.read(spark).collect()
    assert Counter(row.shard for row in rows) == dict.fromkeys(range(4), 200)
    assert sum(row.shard != row.doc_id // 10_000 for row in rows) == 300
    assert has_contiguous_slots(rows)

    assert (
        reshard(spark, new_layout, [1, 1, 1, 1], str(tmp_path / "again")) == new_layout
    )
    two_shard_layout = reshard(spark, new_layout, [3, 1], str(tmp_path / "shrunk"))
    assert Counter(row.shard for row in two_shard_layout.read(spark).collect()) == {
        0: 600,
        1: 200,
    }


def test_layout_above_broadcast_threshold_reads_same_rows(spark, tmp_path, configure):
    layout = write_document_files(spark, tmp_path / "old", [10, 500])
    expected = sorted(layout.read(spark).collect())
    configure(BROADCAST_BYTES.key, "0")
    configure(ROWS_PER_TASK.key, "50")
    assert sorted(layout.read(spark).collect()) == expected


def test_reshard_preserves_edge_case_rows_and_input_columns(spark, tmp_path):
    documents = [(None, None), (1, ""), (2, "é" * 100_000), *[(3, "same" * 500)] * 300]
    input_df = with_clashing_columns(make_df(documents)).withColumns(
        {"shard": F.lit("mine"), "_metadata": F.lit(1)}
    )
    input_df.coalesce(2).write.parquet(str(tmp_path / "old"))
    new_layout = reshard(
        spark,
        ShardLayout.of_table(spark, str(tmp_path / "old")),
        [1] * 4,
        str(tmp_path / "new"),
    )
    rows = new_layout.read(spark).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(documents)
    assert len({row.shard for row in rows if row.doc_id == 3}) >= 3
    assert has_contiguous_slots(rows) and preserves_clashing_columns(rows)


def test_handles_empty_input(spark, tmp_path):
    make_df([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert balanced_shards(spark, str(tmp_path)).collect() == []


def test_query_balances_24_shards_within_one_percent(spark, data_dir):
    rows = balanced_shards(spark, data_dir).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, data_dir, "documents").collect()
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(24)]
    assert max(abs(size - sum(sizes) / 24) for size in sizes) <= 0.01 * sum(sizes) / 24
    assert has_contiguous_slots(rows)
