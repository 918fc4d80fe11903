"""Detect license notices in documents using conditional compression.

A window of text around a cue word such as "license" is compressed once without a dictionary and once
with each template as zstandard's raw dictionary. The more bytes a template saves, the more of it the
window contains. Candidate templates are then verified by word-level alignment, because compression
cannot distinguish "version 2" from "version 3" or detect a negation.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docklens.llm.frames import add_arrow_columns, text_or_empty
from docklens.llm.license_templates import (
    CUE_PATTERN,
    DISTINGUISHING_WORD_PATTERN,
    NEGATION_PATTERN,
    TEMPLATES,
    LicenseTemplate,
)

MIN_SIMILARITY = 0.8

# A template is a candidate if it saves at least this fraction of the bytes it saves on its own text.
_MIN_SAVINGS_RATIO = 0.4
# Passages below this similarity to every candidate template are not reported.
_MIN_REPORTED_SIMILARITY = 0.6
# Number of words before a notice to check for negation, as in "is not, however, licensed under".
_NEGATION_WINDOW = 3
_COMPRESSION_LEVEL = 12

_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+(?:['’]t\b)?")
_FINDINGS_SCHEMA = """
    findings array<struct<license string, confirmed boolean, start int, end int, saved_bytes int, similarity double,
    differences array<struct<expected string, found string>>>>
"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = CUE_PATTERN,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add ``findings`` and the sorted, distinct ``licenses`` of confirmed findings in a single scan.

    Each finding contains the notice's ``start`` and ``end`` offsets in code points, the bytes saved
    by its template, its word-level similarity to the template and the ``differences`` between them.
    It is ``confirmed`` if the similarity is at least ``min_similarity`` and no difference involves a
    negation, a version or part of a license name. Every template must match the ``cues`` regex.

    Null and empty texts have no findings. Texts are never truncated, and all notices are reported
    in order of appearance. Ties between templates are broken by most bytes saved, then by template
    order. Duplicate rows get identical findings.
    """
    if missing_cues := [
        template.license
        for template in templates
        if not re.search(cues, template.text, re.IGNORECASE)
    ]:
        raise ValueError(f"no cue occurs in the templates of {missing_cues}")
    scanned_df = add_arrow_columns(
        documents,
        _LicenseScanner(templates, cues, min_similarity).scan_batch,
        _FINDINGS_SCHEMA,
        text_or_empty(),
    )
    confirmed_licenses = F.filter("findings", lambda finding: finding["confirmed"])[
        "license"
    ]
    return scanned_df.withColumn(
        "licenses", F.array_sort(F.array_distinct(confirmed_licenses))
    )


class _Finding(NamedTuple):
    license: str
    confirmed: bool
    start: int
    end: int
    saved_bytes: int
    similarity: float
    differences: list[tuple[str, str]]


class _CompiledTemplate:
    """A tokenized template and a compressor that uses it as a dictionary."""

    def __init__(
        self, template: LicenseTemplate, baseline_compressor: zstandard.ZstdCompressor
    ) -> None:
        self.license = template.license
        self.words = _normalize_words(_WORD.findall(template.text))
        encoded = _encode_padded(self.words)
        self.compressor = _make_compressor(
            zstandard.ZstdCompressionDict(
                encoded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
        )
        self.full_saving = len(baseline_compressor.compress(encoded)) - len(
            self.compressor.compress(encoded)
        )


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], cues: str, min_similarity: float
    ) -> None:
        self._templates = templates
        self._cues = cues
        self._min_similarity = min_similarity

    @functools.cached_property
    def _plain(self) -> zstandard.ZstdCompressor:
        return _make_compressor(None)

    @functools.cached_property
    def _wordings(self) -> list[_CompiledTemplate]:
        return [
            _CompiledTemplate(template, self._plain) for template in self._templates
        ]

    def scan_batch(self, texts: pa.Array) -> tuple[list[list[_Finding]]]:
        """Return the findings for each text. Only texts containing a cue are converted to Python strings."""
        cue_mask = pc.match_substring_regex(
            texts, self._cues, ignore_case=True
        ).to_pylist()
        return (
            [
                self._scan(texts[row].as_py()) if has_cue else []
                for row, has_cue in enumerate(cue_mask)
            ],
        )

    def _scan(self, text: str) -> list[_Finding]:
        findings, last_end = [], 0
        radius = 2 * max(len(template.text) for template in self._templates)
        for cue in re.finditer(self._cues, text, re.IGNORECASE):
            if cue.start() >= last_end:
                context = list(
                    _WORD.finditer(
                        text, max(last_end, cue.start() - radius), cue.end() + radius
                    )
                )
                cue_index = sum(word.end() <= cue.start() for word in context)
                if best := self._best_finding(
                    _normalize_words(word[0] for word in context), cue_index
                ):
                    last_end = context[best.end - 1].end()
                    findings.append(
                        best._replace(start=context[best.start].start(), end=last_end)
                    )
        return findings

    def _best_finding(self, words: list[str], cue_index: int) -> _Finding | None:
        """Return the best finding covering ``cue_index``, ranked by confirmation and then by matching words."""
        scored = []
        for saved_bytes, template in sorted(
            self._winners(words, cue_index), key=lambda candidate: -candidate[0]
        ):
            finding = self._compare(template, words, cue_index, saved_bytes)
            if finding and finding.similarity >= _MIN_REPORTED_SIMILARITY:
                scored.append(
                    (
                        (
                            finding.confirmed,
                            (2 * finding.similarity - 1) * len(template.words),
                        ),
                        finding,
                    )
                )
        return max(scored, key=lambda entry: entry[0])[1] if scored else None

    def _winners(
        self, words: list[str], cue_index: int
    ) -> Iterator[tuple[int, _CompiledTemplate]]:
        """Yield ``(saved_bytes, template)`` for each template that meets the savings threshold around a cue."""

        @functools.cache
        def measure_window(radius: int) -> tuple[bytes, int]:
            window = _encode_padded(
                words[max(cue_index - radius, 0) : cue_index + radius]
            )
            return window, len(self._plain.compress(window))

        for template in self._wordings:
            window, baseline_size = measure_window(
                1 << (len(template.words) * 5 // 4).bit_length()
            )
            saved_bytes = baseline_size - len(template.compressor.compress(window))
            if saved_bytes >= _MIN_SAVINGS_RATIO * template.full_saving:
                yield saved_bytes, template

    def _compare(
        self,
        template: _CompiledTemplate,
        words: list[str],
        cue_index: int,
        saved_bytes: int,
    ) -> _Finding | None:
        """Align a template outward from the cue, anchored at the cue word occurrence that needs the fewest edits."""
        expected, alignments = template.words, []
        for anchor in (
            index for index, word in enumerate(expected) if word == words[cue_index]
        ):
            start = cue_index - _aligned_prefix_length(
                expected[:anchor][::-1], words[:cue_index][::-1]
            )
            end = cue_index + _aligned_prefix_length(
                expected[anchor:], words[cue_index:]
            )
            opcodes = SequenceMatcher(
                None, expected, words[start:end], autojunk=False
            ).get_opcodes()
            changes = [
                (i1, expected[i1:i2], words[start + j1 : start + j2])
                for tag, i1, i2, j1, j2 in opcodes
                if tag != "equal"
            ]
            alignments.append(
                (
                    sum(max(len(old), len(new)) for _, old, new in changes),
                    start,
                    end,
                    changes,
                )
            )
        if not alignments:
            return None

        num_edits, start, end, changes = min(alignments)
        preceding_words = words[max(start - _NEGATION_WINDOW, 0) : start]
        if negations := [
            word for word in preceding_words if re.fullmatch(NEGATION_PATTERN, word)
        ]:
            changes.insert(0, (0, [], negations))
        is_altered = any(
            expected[position - 1 : position] == ["version"]
            or any(
                re.fullmatch(f"{DISTINGUISHING_WORD_PATTERN}|{NEGATION_PATTERN}", word)
                for word in old + new
            )
            for position, old, new in changes
        )
        similarity = (len(expected) - num_edits) / len(expected)
        differences = [(" ".join(old), " ".join(new)) for _, old, new in changes]
        confirmed = similarity >= self._min_similarity and not is_altered
        return _Finding(
            template.license,
            confirmed,
            start,
            end,
            saved_bytes,
            similarity,
            differences,
        )


def _aligned_prefix_length(expected: list[str], words: list[str]) -> int:
    """Return the length of the prefix of ``words`` that best aligns with ``expected``, penalizing extra words."""
    best, num_matched = (0, 0), 0
    window = words[: len(expected) * 3 // 2 + 3]
    for block in SequenceMatcher(
        None, expected, window, autojunk=False
    ).get_matching_blocks():
        num_matched += block.size
        if block.size:
            best = max(
                best, (3 * num_matched - block.b - block.size, block.b + block.size)
            )
    return best[1]


def _normalize_words(words: Iterator[str] | Sequence[str]) -> list[str]:
    return [word.lower().replace("licenc", "licens") for word in words]


def _encode_padded(words: list[str]) -> bytes:
    """Encode words as one line, padded because Zstandard never starts a match in the last eight bytes."""
    return f" {' '.join(words)} ".encode() + bytes(range(8))


def _make_compressor(
    dictionary: zstandard.ZstdCompressionDict | None,
) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=dictionary,
        write_content_size=False,
        write_dict_id=False,
    )
