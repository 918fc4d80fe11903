import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docklens.llm import linking
from docklens.llm.alignment import (
    max_edit_distance,
    is_similar,
    may_be_similar,
    is_within_edit_distance,
)
from docklens.llm.frames import store
from docklens.llm.linking import SLICE_BYTES, link_within_groups
from docklens.session import ROWS_PER_TASK
from tests.llm.corpora import edit_distance, make_df, connected_components


@settings(deadline=None, max_examples=500)
@given(st.text("abc", max_size=16), st.text("abc", max_size=16), st.integers(0, 16))
def test_banded_alignment_matches_full_edit_distance(left, right, max_distance):
    assert is_within_edit_distance(left, right, max_distance) == (
        edit_distance(left, right) <= max_distance
    )


def test_alignment_band_expands_for_large_edit_distance():
    rng = random.Random(0)
    left = rng.choices(range(4), k=900)
    right = rng.choices(range(4), k=760)
    distance = edit_distance(left, right)
    assert distance > 300
    assert is_within_edit_distance(
        left, right, distance
    ) and not is_within_edit_distance(left, right, distance - 1)


def test_similarity_threshold_is_inclusive():
    assert [max_edit_distance(length, 0.8) for length in (4, 5, 10, 14)] == [0, 1, 2, 2]


@pytest.mark.parametrize(
    "limits", [{}, {SLICE_BYTES: 10_000}, {SLICE_BYTES: 40_000, ROWS_PER_TASK: 50}]
)
def test_components_match_brute_force_regardless_of_task_size(configure, limits):
    for limit, value in limits.items():
        configure(limit.key, str(value))
    rng = random.Random(1)
    # One skewed group holds most nodes: many share a position, and the rest match at most a neighbour.
    positions = {node: 0 if node < 150 else rng.randrange(1_000) for node in range(400)}
    groups = {node: {0 if node < 330 else 1, 2 + node % 40} for node in positions}

    def make_matcher(members):
        member_positions = members["spot"].to_numpy()
        return (
            lambda left, right: np.abs(member_positions[left] - member_positions[right])
            <= 2
        )

    rows = [
        (group, node, 1_000 + positions[node], positions[node])
        for node in positions
        for group in groups[node]
    ]
    labels_df = link_within_groups(
        make_df(rows, "group bigint, node bigint, size int, spot int"),
        make_matcher,
        0.9,
        store,
    )
    pairs = itertools.combinations(positions, 2)
    expected_edges = [
        (a, b)
        for a, b in pairs
        if groups[a] & groups[b] and abs(positions[a] - positions[b]) <= 2
    ]
    assert connected_components(positions, labels_df.collect()) == connected_components(
        positions, expected_edges
    )


@pytest.mark.parametrize("similarity", [0, 0.5, 0.8, 0.9, 1])
def test_batch_alignment_matches_per_pair_alignment(similarity):
    rng, pairs = random.Random(2), []
    for size in [*range(400)] * 4:
        text = rng.choices("abé😀", k=size)
        edited = list(text)
        for _ in range(rng.randint(0, 2 * max_edit_distance(size, similarity) + 1)):
            offset = rng.randint(0, len(edited))
            edited[offset : offset + rng.randint(0, 1)] = rng.choices(
                "abé", k=rng.randint(0, 2)
            )
        pairs.append(sorted(("".join(text), "".join(edited)), key=len, reverse=True))
    expected = [
        max_edit_distance(len(pair[0]), similarity) >= 64
        or is_similar(*pair, similarity)
        for pair in pairs
    ]
    length_mask = [
        len(left) - len(right) <= max_edit_distance(len(left), similarity)
        for left, right in pairs
    ]
    assert (
        may_be_similar(*zip(*pairs), similarity).tolist()
        == np.logical_and(expected, length_mask).tolist()
    )


def test_prunes_ngram_false_positives_before_per_pair_alignment(monkeypatch):
    rng, alignment_calls = random.Random(3), []
    texts = ["".join(rng.choices("abc", k=100)) for _ in range(200)]
    texts[-1] = texts[0][10:] + "d" * 10
    monkeypatch.setattr(
        linking,
        "is_similar",
        lambda *args: alignment_calls.append(args) or is_similar(*args),
    )
    tile = pa.table(
        {
            "side": [0] * 100 + [1] * 100,
            "size": [100] * 200,
            "node": range(200),
            "text": texts,
        }
    )
    assert linking._find_similarity_edges(tile, 0.8).to_pylist() == [
        {"source": 199, "target": 0}
    ]
    assert len(alignment_calls) < 50


def test_each_pass_shuffles_less_than_full_input_without_losing_links(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    configure(SLICE_BYTES.key, "400")
    rng = random.Random(4)
    shuffle_sizes = []
    original_repartition = type(make_df([])).repartitionById
    originals = ["".join(rng.choices("abcdefgh", k=size)) for size in range(30, 270, 2)]
    texts = originals + [
        text[max_edit_distance(len(text), 0.8) :] for text in originals
    ]

    def repartition_spy(df, *args):
        shuffle_sizes.append(df.agg(F.sum("size")).first()[0])
        return original_repartition(df, *args)

    monkeypatch.setattr(type(make_df([])), "repartitionById", repartition_spy)
    members_df = make_df(list(enumerate(texts)), "node bigint, text string")
    labels_df = linking.link_similar_texts(
        members_df, make_df([], "node bigint, component bigint"), 0.8, store
    )
    assert max(shuffle_sizes) < sum(map(len, texts))
    assert connected_components(range(240), labels_df.collect()) == {
        node: node % 120 for node in range(240)
    }
