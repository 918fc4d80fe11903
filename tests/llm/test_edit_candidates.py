import itertools
import random
import string

import pytest

from docklens.llm import edit_candidates
from docklens.llm.alignment import max_edit_distance
from docklens.llm.edit_candidates import candidates
from tests.llm.corpora import edit_similarity, prose


def collect_candidate_pairs(texts, similarity):
    texts = sorted(texts, key=len)
    results = candidates(texts, texts, similarity)
    return {
        frozenset((texts[i], texts[j]))
        for i, candidate_indices in results
        for j in candidate_indices
        if j != i
    }


@pytest.mark.parametrize("similarity", [0, 0.5, 0.7, 0.8, 0.9, 1])
def test_no_false_negatives_on_small_alphabet(similarity):
    rng = random.Random(0)
    texts = {"".join(rng.choices("aé", k=rng.randint(1, 16))) for _ in range(150)}
    similar_pairs = {
        frozenset(pair)
        for pair in itertools.combinations(texts, 2)
        if edit_similarity(*pair) >= similarity
    }
    assert similar_pairs <= collect_candidate_pairs(texts, similarity)


@pytest.mark.parametrize("similarity", [0.7, 0.8, 0.9])
def test_finds_pairs_at_max_edit_distance(similarity):
    rng, expected_pairs = random.Random(1), set()
    for length in [*range(10, 70), 299, 300, 760, 1_000, 1_601, 4_000]:
        text, max_edits = "".join(
            rng.choices(string.ascii_lowercase, k=length)
        ), max_edit_distance(length, similarity)
        edit_positions, half_edits = {
            i * length // max_edits for i in range(max_edits)
        }, max_edits // 2
        variants = [
            text[max_edits:],
            text[:-max_edits],
            "0" * max_edits + text,
            text + "0" * max_edits,
            text[half_edits:] + "0" * half_edits,
        ]
        for edit in ("", "0", "{}0"):
            variants.append(
                "".join(
                    edit.format(char) if pos in edit_positions else char
                    for pos, char in enumerate(text)
                )
            )
        expected_pairs |= {
            frozenset((text, variant)) for variant in variants if variant != text
        }
    assert expected_pairs <= collect_candidate_pairs(
        set().union(*expected_pairs), similarity
    )


def test_prunes_unrelated_texts():
    assert not collect_candidate_pairs(
        [prose(seed, 200 if seed < 50 else 12) for seed in range(5_000)], 0.8
    )


@pytest.mark.parametrize("size", [400, 700])
def test_prunes_long_unrelated_texts_without_scanning_every_position(size, monkeypatch):
    texts = [prose(seed, 300)[:size] for seed in range(600)]
    monkeypatch.setattr(
        edit_candidates,
        "_missing_grams",
        lambda *_: pytest.fail("every place was searched"),
    )
    assert not list(candidates(texts[:300], texts[300:], 0.8))


@pytest.mark.parametrize("edit", ["", "0", "{}0"])
def test_finds_pairs_when_each_edit_changes_a_different_ngram(edit, monkeypatch):
    monkeypatch.setattr(edit_candidates, "_BLOCK_TEXTS", 70)
    monkeypatch.setattr(edit_candidates, "_STEP_PAIRS", 70 * 30)
    rng, expected_pairs = random.Random(2), set()
    for length in [
        *rng.choices(range(40, 50), k=150),
        *rng.choices(range(380, 420), k=100),
        850,
        1_300,
    ]:
        text = "".join(rng.choices(string.ascii_lowercase, k=length))
        edit_positions = {
            5 * i + rng.randrange(2) for i in range(max_edit_distance(length, 0.8))
        }
        variant = "".join(
            edit.format(char) if pos in edit_positions else char
            for pos, char in enumerate(text)
        )
        expected_pairs.add(frozenset((text, variant)))
    assert collect_candidate_pairs(set().union(*expected_pairs), 0.8) == expected_pairs
