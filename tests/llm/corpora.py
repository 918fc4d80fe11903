"""Synthetic text generators and reference implementations for the corpus operators."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklens.runtime import create_small_dataframe

# Column names the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "added",
    "match",
    "document",
    "row",
    "node",
    "group",
    "size",
    "lines",
    "origin",
    "ruling",
    "a.b",
)


def make_df(
    rows: Iterable[Sequence], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return create_small_dataframe(SparkSession.active(), list(rows), schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def preserves_clashing_columns(rows: Sequence) -> bool:
    return bool(rows) and all(
        row[name] == name for row in rows for name in CLASHING_NAMES
    )


def random_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))
        for _ in range(num_words)
    ]


def prose(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words)).capitalize() + "."


def with_words_replaced(text: str, positions: Iterable[int], seed: int = 0) -> str:
    words = text.split(" ")
    for pos in positions:
        words[pos] = random_words(1_000_003 * seed + pos, 1)[0]
    return " ".join(words)


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_item != right_item),
                )
            )
    return row[-1]


def edit_similarity(left: Sequence, right: Sequence) -> float:
    return 1 - edit_distance(left, right) / max(len(left), len(right)) + 1e-12


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
