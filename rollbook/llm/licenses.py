"""License detection: find license texts and notices in documents, with coverage and offsets.

Texts are normalized to lowercase letters and digits, so comment markers and line breaks are
ignored. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects fingerprints such that any common
15-byte substring yields a common fingerprint. An inverted index of template fingerprints generates
candidate templates and diagonals, and a banded word-level local alignment scores each candidate.

The scan is a single pass with no shuffle. Null text is treated as empty. Each row gets its own
result, regardless of `doc_id`.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    lit,
    size,
    sort_array,
)

from rollbook.llm import batches
from rollbook.llm.batches import ALPHANUMERIC, TokenizedChunk
from rollbook.llm.license_templates import TEMPLATES, Template
from rollbook.sources.tables import read_table

MIN_COVERAGE = 0.7
# Number of consecutive 8-byte hashes per window. Each window's minimum is a fingerprint.
WINNOW_WINDOW = 8
# Limits the size of the template index, which is shipped to every task.
MAX_TEMPLATE_CHARS = 16 * 2**20

_MATCH, _EDIT = 2, -1
_FINDINGS_SCHEMA = "array<struct<license_id:string,coverage:double,start:int,end:int>>"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each document's `doc_id` and license `matches`, ordered by position in the text.

    Each match has a `license_id`, `start` and `end` offsets in code points, and `coverage`, the
    fraction of template words matched. When matches overlap, the highest-scoring one is kept.

    Raises:
        ValueError: A template is too short to fingerprint, or the templates are too long in total.
    """
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates must have 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    scan_udf = batches.chunked_udf(
        _Matcher(templates, min_coverage).scan, _FINDINGS_SCHEMA
    )
    return docs.select("doc_id", scan_udf("text").alias("matches"))


def winnow(words: TokenizedChunk) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints and the word index at which each first became the window minimum."""
    normalized = words.data.translate(
        None, bytes(b for b in range(256) if not ALPHANUMERIC[b])
    )
    hashes = batches.mix64(batches.uint64_windows(normalized)[:-8])
    minima = batches.sliding_reduce(np.minimum, hashes, WINNOW_WINDOW)
    word_offsets = batches.sizes_to_offsets(words.ends - words.starts)
    text_offsets = word_offsets[words.first]

    # Zero out windows that cross a text boundary so that each text is winnowed independently.
    boundary_windows = np.subtract.outer(
        text_offsets, np.arange(1, WINNOW_WINDOW + 7)
    ).ravel()
    minima[
        boundary_windows[(boundary_windows >= 0) & (boundary_windows < len(minima))]
    ] = 0
    positions = np.flatnonzero(
        (np.diff(minima, prepend=np.uint64(0)) != 0) & (minima != 0)
    )
    return minima[positions], np.searchsorted(word_offsets, positions, "right") - 1


def align(
    template: np.ndarray, text: np.ndarray, min_diag: int, max_diag: int
) -> tuple[int, np.ndarray]:
    """Compute the best local alignment within the band of diagonals `min_diag` to `max_diag`.

    A diagonal is a text position minus a template position. Returns the alignment score and the
    (template, text) positions of each pair of matching words.
    """
    band = np.arange(max_diag - min_diag + 1)
    text_positions = np.add.outer(np.arange(len(template)) + min_diag, band)
    in_bounds = (text_positions >= 0) & (text_positions < len(text))
    is_equal = in_bounds & (text.take(text_positions, mode="clip") == template[:, None])
    match_scores = np.where(is_equal, _MATCH, _EDIT)

    scores = np.zeros((len(template) + 1, len(band) + 1), np.int64)
    for i, row_scores in enumerate(match_scores):
        from_prev_row = np.maximum(
            scores[i, :-1] + row_scores, scores[i, 1:] + _EDIT
        ).clip(0)
        scores[i + 1, :-1] = (
            np.maximum.accumulate(from_prev_row - _EDIT * band) + _EDIT * band
        )

    i, diagonal = np.unravel_index(scores.argmax(), scores.shape)
    pairs = []
    while (score := scores[i, diagonal]) > 0:
        if score == scores[i - 1, diagonal] + match_scores[i - 1, diagonal]:
            i -= 1
            if is_equal[i, diagonal]:
                pairs.append((i, text_positions[i, diagonal]))
        elif score == scores[i - 1, diagonal + 1] + _EDIT:
            i, diagonal = i - 1, diagonal + 1
        else:
            diagonal -= 1
    return int(scores.max()), np.array(pairs[::-1], np.int64).reshape(-1, 2)


class _Match(NamedTuple):
    score: int
    coverage: float
    template: int
    first: int
    last: int


class _Matcher:
    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self.min_coverage = min_coverage
        self.license_ids = pa.array([template.license_id for template in templates])
        words = TokenizedChunk(
            pa.array([template.text for template in templates]), ALPHANUMERIC
        )
        required = TokenizedChunk(
            pa.array([template.required for template in templates]), ALPHANUMERIC
        )
        self.words = np.split(words.hashes(), words.first[1:-1])
        self.required = [
            set(r.tolist()) for r in np.split(required.hashes(), required.first[1:-1])
        ]
        # Maximum distance that insertions and deletions may shift a match from its diagonal.
        self.drift = np.maximum(np.diff(words.first) // 4, 1)

        fingerprints, positions = winnow(words)
        self.index = batches.build_hash_index(fingerprints)
        self.template_of = words.rows[positions]
        self.word_of = positions - words.first[words.rows[positions]]
        counts = np.bincount(self.template_of, minlength=len(templates))
        if not counts.all():
            raise ValueError(
                f"too short to be found: {templates[counts.argmin()].text!r}"
            )
        # Use a lower threshold because an edited word also changes neighboring fingerprints.
        self.hits_needed = counts * min_coverage**4

    def scan(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedChunk(texts, ALPHANUMERIC)
        hashes, verified = words.hashes(), []
        for template_idx, row, min_diag, max_diag in self._candidates(words):
            verified += self._verify(
                template_idx, hashes, words.first[row : row + 2], min_diag, max_diag
            )
        is_covered = np.zeros(len(words.rows), np.bool_)
        selected = []
        for match in sorted(
            verified, key=lambda m: (-m.score, -m.coverage, m.template, m.first)
        ):
            if not is_covered[match.first : match.last + 1].any():
                is_covered[match.first : match.last + 1] = True
                selected.append(match)

        selected.sort(key=lambda match: match.first)
        locations = np.array(
            [(m.template, m.first, m.last) for m in selected], np.int64
        )
        template_indices, first, last = locations.reshape(-1, 3).T
        matches = batches.struct_array(
            license_id=self.license_ids.take(template_indices),
            coverage=np.array([match.coverage for match in selected], np.float64),
            **words.span(first, last),
        )
        return batches.lists_by_row(words.rows[first], matches, len(texts))

    def _candidates(self, words: TokenizedChunk) -> Iterator[tuple[int, int, int, int]]:
        """Return (template, row, min diagonal, max diagonal) for each band with enough hits."""
        fingerprints, positions = winnow(words)
        keys = ["template", "row", "diagonal"]
        hits = [
            pa.table(
                [self.template_of[entries], words.rows[positions[probes]], diagonals],
                keys,
            )
            .group_by(keys, use_threads=False)
            .aggregate([([], "count_all")])
            for probes, entries in batches.matches(self.index, fingerprints)
            if len(diagonals := positions[probes] - self.word_of[entries])
        ]
        if not hits:
            return iter(())
        sorted_hits = pa.concat_tables(hits).sort_by(
            [(key, "ascending") for key in keys]
        )
        template, row, diagonal, count = (
            column.to_numpy() for column in sorted_hits.columns
        )
        is_boundary = (
            np.diff(template)
            | np.diff(row)
            | (np.diff(diagonal) > self.drift[template[1:]])
        )
        first = np.append(0, np.flatnonzero(is_boundary) + 1)
        last = np.append(first[1:], len(row)) - 1
        has_enough_hits = (
            np.add.reduceat(count, first) >= self.hits_needed[template[first]]
        )
        first = first[has_enough_hits]
        last = last[has_enough_hits]
        return zip(template[first], row[first], diagonal[first], diagonal[last])

    def _verify(
        self,
        template_idx: int,
        word_hashes: np.ndarray,
        bounds: np.ndarray,
        min_diag: int,
        max_diag: int,
    ) -> Iterator[_Match]:
        """Yield the best match within the band and text bounds, then search either side of it."""
        template = self.words[template_idx]
        required = self.required[template_idx]
        min_diag = min_diag - self.drift[template_idx] - 1
        max_diag = max_diag + self.drift[template_idx] + 1
        regions = [(max(min_diag, bounds[0]), min(max_diag + len(template), bounds[1]))]
        while regions:
            start, end = regions.pop()
            text = word_hashes[start:end]
            if len(text) < max(1, int(self.min_coverage * len(template))):
                continue
            if not required.issubset(text.tolist()):
                continue
            score, pairs = align(template, text, min_diag - start, max_diag - start)
            coverage = len(pairs) / len(template)
            if (
                score
                and coverage >= self.min_coverage
                and required.issubset(template[pairs[:, 0]])
            ):
                first, last = start + pairs[[0, -1], 1]
                yield _Match(score, coverage, template_idx, first, last)
                regions += [(start, first), (last + 1, end)]


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document names or quotes, with coverage and spans."""
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("matches").cast("bigint").alias("n_matches"),
        array_join(sort_array(array_distinct("matches.license_id")), ",").alias(
            "licenses"
        ),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("best_coverage"),
        "matches",
    )
