"""Merge paragraphs duplicated from earlier documents into passages.

A location is a range within a text: `start` and `end` are code point offsets, `first` and `stop`
are word offsets (both ranges are half-open), and `words` is the word count of the whole text. A
matched paragraph also has a `source`, the earliest text containing it, and its offsets there,
`source_first` and `source_stop`. `alike_before` and `alike_after` indicate whether the adjacent
paragraphs in the two texts have a matching start or end.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from rollbook.llm import batches
from rollbook.llm.batches import NON_SPACE, TokenizedChunk
from rollbook.llm.documents import DOCUMENT_KEY
from rollbook.llm.minhash import Similarity
from rollbook.operators.skew import salted_lookup_join
from rollbook.storage.scratch import materialize, stores_result

LOCATION_COLUMNS = (*DOCUMENT_KEY, "first", "stop", "words", "start", "end")


@stores_result
def copied_passages(
    matched: DataFrame, texts: DataFrame, min_words: int, similarity: Similarity
) -> DataFrame:
    """Merge adjacent duplicate paragraphs into spans of at least `min_words` words or a whole text.

    `matched` is a materialized table of matched paragraphs. `texts` maps `holder` to `text`.
    """
    duplicates = matched.select(*LOCATION_COLUMNS).union(
        _extend_matches_over_edits(matched, texts, similarity)
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_passage_start = prev_max_stop.isNull() | (col("first") > prev_max_stop)
    return (
        duplicates.withColumn("opening", when(is_passage_start, col("first")))
        .withColumn("opening", F.max("opening").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "words", "opening")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max("stop").alias("stop"),
        )
        .filter(col("stop") - col("opening") >= least("words", lit(min_words)))
        .select(*DOCUMENT_KEY, "start", "end")
    )


def _extend_matches_over_edits(
    matched: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return locations that extend matched paragraphs over adjacent edited paragraphs.

    A single edit puts a short paragraph below the threshold, so it is verified with its neighbors.
    """

    def verify_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches(
            batches.split_batches(record_batches), "source_text"
        ):
            near_duplicates = []
            for row in batch.to_pylist():
                near_duplicates += _with_spans(
                    row["text"], list(_find_near_duplicate_spans(similarity, **row))
                )
            yield pa.RecordBatch.from_struct_array(
                pa.array(near_duplicates, batch["places"].type.value_type)
            )

    def may_have_adjacent_edit(location: Column, index: Column) -> Column:
        preceding = get("places", index - 1)
        following = get("places", index + 1)
        gaps = (
            following["first"] - location["stop"],
            following["source_first"] - location["source_stop"],
        )
        return (
            (2 * least(*gaps) > greatest(*gaps))
            | (
                location["alike_before"]
                & ~location["first"].eqNullSafe(preceding["stop"])
            )
            | (
                location["alike_after"]
                & ~location["stop"].eqNullSafe(following["first"])
            )
        )

    match = struct(
        *LOCATION_COLUMNS, "source_first", "source_stop", "alike_before", "alike_after"
    )
    locations = sort_array(collect_set(match))
    pairs = matched.groupBy("holder", "source").agg(locations.alias("places"))
    pairs = materialize(
        pairs.filter(size(F.filter("places", may_have_adjacent_edit)) > 0)
    )
    candidate_ids = pairs.select(
        explode(array("holder", "source")).alias("holder")
    ).distinct()
    candidate_texts = texts.select("holder", col("text").cast("binary"))
    candidate_texts = materialize(
        candidate_texts.join(candidate_ids.hint("shuffle_hash"), "holder").distinct()
    )

    with_doc_text = candidate_texts.join(pairs, "holder")
    sources = candidate_texts.toDF("source", "source_text")
    text_pairs = salted_lookup_join(
        with_doc_text, sources, ["source"], spread_by="holder", like=pairs
    )
    schema = pairs.schema["places"].dataType.elementType
    return (
        text_pairs.select("text", "source_text", "places")
        .mapInArrow(verify_batches, schema)
        .select(*LOCATION_COLUMNS)
    )


def _find_near_duplicate_spans(
    similarity: Similarity, text: bytes, source_text: bytes, places: list[dict]
) -> Iterator[dict]:
    """Yield the near-duplicate spans of two texts, given their matched paragraphs in order.

    Paragraphs adjacent in both texts are merged into blocks, and blocks separated by edits are
    chained. Each chain is extended in both directions over edited paragraphs whose first or last
    word is unchanged. The fully extended chain is verified first. If that fails, the one-sided
    extensions, the unextended chain and each pair of consecutive blocks are verified instead.
    """
    doc_words = text.lower().split()
    source_words = source_text.lower().split()
    unmatched = _paragraph_bounds(text) - {
        (location["first"], location["stop"]) for location in places
    }
    forward = [dict(unmatched), dict(_paragraph_bounds(source_text))]
    backward = [{stop: first for first, stop in bounds.items()} for bounds in forward]

    def extend_location(
        location: dict, field: str, doc_bounds: dict, source_bounds: dict
    ) -> dict:
        doc_pos = location[field]
        source_pos = location[f"source_{field}"]
        while doc_pos in doc_bounds and source_pos in source_bounds:
            doc_para = doc_words[slice(*sorted((doc_pos, doc_bounds[doc_pos])))]
            source_para = source_words[
                slice(*sorted((source_pos, source_bounds[source_pos])))
            ]
            if (
                doc_para[0] != source_para[0] and doc_para[-1] != source_para[-1]
            ) or not _is_edit(doc_para, source_para):
                break
            doc_pos = doc_bounds[doc_pos]
            source_pos = source_bounds[source_pos]
        return location | {field: doc_pos, f"source_{field}": source_pos}

    def is_similar(location: dict) -> bool:
        doc_shingles = similarity.shingles(
            b" ".join(doc_words[location["first"] : location["stop"]])
        )
        source_shingles = similarity.shingles(
            b" ".join(source_words[location["source_first"] : location["source_stop"]])
        )
        return similarity.reached(
            len(doc_shingles & source_shingles),
            len(doc_shingles) + len(source_shingles),
        )

    chains = [places[:1]]
    for left, right in pairwise(places):
        doc_gap = slice(left["stop"], right["first"])
        source_gap = slice(left["source_stop"], right["source_first"])
        if (doc_gap.start, source_gap.start) == (doc_gap.stop, source_gap.stop):
            chains[-1][-1] = _merge_locations(chains[-1][-1], right)
        elif _is_edit(doc_words[doc_gap], source_words[source_gap]):
            chains[-1].append(right)
        else:
            chains.append([right])
    for blocks in chains:
        merged = _merge_locations(blocks[0], blocks[-1])
        left_extended = extend_location(merged, "first", *backward)
        right_extended = extend_location(merged, "stop", *forward)
        if (extended := _merge_locations(left_extended, right_extended)) != blocks[0]:
            fallbacks = [
                left_extended,
                right_extended,
                merged,
                *starmap(_merge_locations, pairwise(blocks)),
            ]
            yield from (
                [extended] if is_similar(extended) else filter(is_similar, fallbacks)
            )


def _paragraph_bounds(text: bytes) -> set[tuple[int, int]]:
    """Return the (`first`, `stop`) word offsets of each non-blank line."""
    word_counts = (len(line.split()) for line in text.split(b"\n"))
    return set(pairwise(accumulate(filter(None, word_counts), initial=0)))


def _is_edit(left: list[bytes], right: list[bytes]) -> bool:
    """Check whether both lists share over half their words, indicating an edit, not new text."""
    threshold = max(len(left), len(right)) / 2
    return (
        min(len(left), len(right)) > threshold
        and (Counter(left) & Counter(right)).total() > threshold
    )


def _with_spans(text: bytes, locations: list[dict]) -> list[dict]:
    """Return the locations with `start` and `end` recomputed from their word offsets."""
    if not locations:
        return []
    first, stop = np.array(
        [(location["first"], location["stop"]) for location in locations]
    ).T
    spans = TokenizedChunk(pa.array([text]), NON_SPACE).span(first, stop - 1)
    return [
        location | span
        for location, span in zip(locations, pa.table(spans).to_pylist())
    ]


def _merge_locations(first: dict, last: dict) -> dict:
    """Return a location whose word range runs from the start of `first` to the end of `last`."""
    return first | {field: last[field] for field in ("stop", "source_stop")}
