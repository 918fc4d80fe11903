import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docklens.llm.crf import LinearChainCRF, likelihood_gradient
from docklens.llm.quality import (
    FEATURES,
    assess_quality,
    drop_low_quality,
    fit_line_model,
)
from docklens.llm.tables import read_table
from tests.llm.corpora import (
    make_df,
    preserves_clashing_columns,
    random_words,
    prose,
    with_clashing_columns,
)

ALL_CONTENT_MODEL = LinearChainCRF(np.zeros(len(FEATURES)), 0.0)
LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def model(spark, data_dir):
    """Fit a line model using only the labels of even document IDs."""
    labels_df = read_table(spark, data_dir, "labels").filter("doc_id % 2 = 0")
    return fit_line_model(read_table(spark, data_dir, "documents"), labels_df)


def score(model, features, labels):
    labels = np.array(labels, bool)
    return (features @ model.weights)[labels].sum() - model.switch_cost * (
        labels[1:] != labels[:-1]
    ).sum()


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.parametrize("switch_cost", [-0.7, 0.0, 0.5, 3.0])
def test_viterbi_finds_highest_scoring_label_sequence(switch_cost):
    rng = np.random.default_rng(1)
    model = LinearChainCRF(rng.normal(size=3), switch_cost)
    features = rng.normal(size=(24, 3))
    offsets = [0, 1, 1, 8, 16, 24]
    expected = []
    for start, end in itertools.pairwise(offsets):
        label_sequences = itertools.product([False, True], repeat=end - start)
        expected += max(
            label_sequences,
            key=lambda labels: score(model, features[start:end], labels),
        )
    assert model.decode(features, np.array(offsets)).tolist() == expected


def test_forward_backward_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    params = rng.normal(size=4)
    features = rng.normal(size=(6, 3))
    labels = rng.random(6) < 0.5

    def log_likelihood(params):
        model = LinearChainCRF(params[:-1], params[-1])
        scores = [
            score(model, features, candidate)
            for candidate in itertools.product([0, 1], repeat=6)
        ]
        return (score(model, features, labels) - np.logaddexp.reduce(scores)) / 6

    expected = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-6
        for step in np.eye(4) * 1e-6
    ]
    gradient = likelihood_gradient(
        LinearChainCRF(params[:-1], params[-1]), features[None], labels[None]
    )
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_counts_match_brute_force_on_edge_case_texts():
    rng = random.Random(3)
    tokens = [
        "a ",
        "a ",
        "b ",
        "a",
        "é語",
        "\n",
        "\n",
        "\r",
        "\t",
        "\xa0",
        "#",
        "<|",
        "\x00",
        "overeightbytes ",
    ]
    texts = [
        "".join(rng.choices(tokens, k=rng.randrange(60))) * rng.randint(1, 2)
        for _ in range(500)
    ]
    texts += [None, "", "\n\n", prose(1, 100_000), "x" * 300_000]
    for row in assess_quality(make_df(enumerate(texts)), ALL_CONTENT_MODEL).collect():
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == reference_counts(row.text or "")


def test_base_rules_at_threshold_boundaries():
    phrase = random_words(1, 5)
    at_limit, over_limit = (
        " ".join(phrase + random_words(2, filler_count) + phrase)
        for filler_count in (40, 39)
    )
    rows = sorted(
        assess_quality(
            make_df(enumerate([prose(0, 9), prose(0, 10), at_limit, over_limit, None])),
            ALL_CONTENT_MODEL,
        ).collect()
    )
    assert [row.base_failed for row in rows] == [True, False, False, True, True]
    assert [row.kept for row in rows] == [False, True, True, False, False]


def test_predictions_match_labels_on_holdout_set(spark, data_dir, model):
    labelled_df = read_table(spark, data_dir, "documents").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    assessed_df = assess_quality(labelled_df.filter("doc_id % 2 = 1"), model).filter(
        "not base_failed"
    )
    keep_rate_by_label = dict(
        assessed_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.99
    assert keep_rate_by_label[0] <= 0.1


def test_filters_mixed_documents_by_content_ratio(model):
    # Synthetic navigation menu lines.
    menus = [" | ".join(random_words(seed, 12)) for seed in range(6)]
    article = [menus[0], prose(1, 60), "", prose(2, 60), menus[1]]
    link_page = [*menus[:3], prose(3, 40), *menus[3:]]
    article_row, link_row = sorted(
        assess_quality(
            make_df(enumerate(map("\n".join, [article, link_page]))), model
        ).collect()
    )
    assert (article_row.boilerplate_lines, article_row.kept) == ([0, 4], True)
    assert set(link_row.boilerplate_lines) >= {0, 1, 2, 4, 5, 6}
    assert not link_row.kept and not link_row.base_failed


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, None), (None, 1), (3, 1), (3, 0)]])
def test_falls_back_to_all_content_model_when_a_class_is_missing(labels):
    documents_df = make_df((doc_id, prose(doc_id, 20)) for doc_id in range(4))
    assert not fit_line_model(documents_df, make_df(labels, LABEL_SCHEMA)).weights.any()


def test_drop_low_quality_preserves_duplicate_rows_and_input_columns(model):
    input_df = with_clashing_columns(
        make_df([(1, prose(1, 50)), (1, prose(1, 50)), (None, prose(2, 50)), (3, None)])
    )
    filtered_rows = drop_low_quality(
        input_df.withColumn("kept", F.lit("mine")), model
    ).collect()
    assert [row.kept for row in filtered_rows] == ["mine"] * 3
    assert preserves_clashing_columns(filtered_rows)
    assert drop_low_quality(make_df([]), model).collect() == []
