"""Substring deduplication: remove long passages that also appear in an earlier document.

Paragraphs (lines with at least one word) are bucketed with MinHash LSH. Candidates are verified by
exact Jaccard similarity and clustered. The document with the smallest `doc_id` owns the cluster,
and occurrences in all other documents are duplicates. Edited paragraphs next to duplicates also
count if the passage as a whole is similar to its source. Consecutive duplicate paragraphs are
removed if they total at least `min_words` words or make up the whole text, so an isolated line of
boilerplate is kept.

Paragraph similarity misses passages pasted into the middle of a paragraph or across several. To
catch these, every run (a sliding window of `min_words` words) gets an extra band key, its anchor:
the minimum hash of its long shingles, which adjacent runs usually share. Runs with colliding
anchors are compared by hash, and each is likewise kept only in its earliest document.

Words are split on ASCII whitespace and compared with A-Z lowercased. Repetition within a document
is kept. Null and empty texts are unchanged. Rows that share a `doc_id` count as one document, as do
all rows with a null `doc_id`, which sort last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from rollbook.llm import batches
from rollbook.llm.batches import NON_SPACE, TokenizedChunk
from rollbook.llm.columns import merge_spans, empty_spans, replace_spans, span_length
from rollbook.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    document_key,
    unused_column_name,
    with_findings,
    with_text,
)
from rollbook.llm.minhash import Similarity, cluster_paragraphs
from rollbook.llm.passages import LOCATION_COLUMNS, copied_passages
from rollbook.operators.skew import salted_lookup_join, get_shuffle_partitions
from rollbook.sources.tables import read_table
from rollbook.storage.scratch import materialize, stores_result

MIN_WORDS = 50
# Maximum number of runs per anchor to compare in a single task.
TASK_RUNS = 100_000


@stores_result
def repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `checksum` and the merged `spans` to remove for each affected document."""
    if min_words < similarity.shingle_words:
        raise ValueError("a passage must be at least one shingle long")
    texts = docs.select(*document_key(), "text")
    texts = texts.withColumn("holder", xxhash64(*DOCUMENT_KEY))
    collisions = _find_key_collisions(texts, min_words, similarity)
    candidates = materialize(texts.join(collisions.hint("shuffle_hash"), "holder"))
    paragraphs = _find_duplicate_paragraphs(candidates, min_words, similarity)
    passages = copied_passages(paragraphs, candidates, min_words, similarity)
    spans = collect_list(struct("start", "end"))
    duplicates = passages.union(_find_duplicate_runs(candidates, min_words))
    return duplicates.groupBy(*DOCUMENT_KEY).agg(merge_spans(spans).alias("spans"))


def cut_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return all documents with `repeated_spans` removed. A duplicate may have no words left."""
    findings_col = unused_column_name(docs)
    annotated = with_findings(
        docs, repeated_spans(docs, min_words, similarity), findings_col
    )
    return with_text(
        annotated, replace_spans(col("text"), col(findings_col)["spans"])
    ).drop(findings_col)


class _Chunk:
    """A small batch of tokenized documents, with access to their paragraphs and runs."""

    def __init__(self, rows: pa.RecordBatch, min_words: int):
        self.rows, self.min_words = rows, min_words
        self.words = TokenizedChunk(rows["text"], NON_SPACE)
        self.hashes = self.words.hashes()

    def paragraphs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and word count of each paragraph."""
        line_feeds = np.flatnonzero(
            np.frombuffer(self.words.data, np.uint8) == ord("\n")
        )
        boundaries = np.append(0, np.searchsorted(self.words.starts, line_feeds))
        sizes = np.diff(boundaries)
        return boundaries[:-1][sizes > 0], sizes[sizes > 0]

    def neighbours(self, indices: np.ndarray) -> dict[str, pa.Array]:
        """Return first and last word hashes of the paragraphs `before` and `after` each index."""
        first, size = self.paragraphs()
        boundary_hashes = self.hashes[
            np.stack([first, first + size - 1], axis=1)
        ].astype(np.int32)
        rows = np.append(self.words.rows[first], -1)
        columns = {}
        for name, adjacent in [("before", indices - 1), ("after", indices + 1)]:
            same_doc = rows[adjacent] == rows[indices]
            columns[name] = batches.list_array(
                batches.sizes_to_offsets(2 * same_doc),
                boundary_hashes[adjacent[same_doc]].ravel(),
            )
        return columns

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and anchor hash of each run."""
        shingle_words = max(1, self.min_words // 3)
        shingles = batches.mix64(batches.window_hashes(self.hashes, shingle_words))
        anchors = batches.sliding_reduce(
            np.minimum, shingles, self.min_words - shingle_words + 1
        )
        first = np.flatnonzero(self.words.fit(np.arange(len(anchors)), self.min_words))
        return first, anchors[first].view(np.int64)

    def colliding(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that appear in this chunk's `keys` column."""
        mask = np.zeros(keys.size, np.bool_)
        index = batches.build_hash_index(
            self.rows["keys"].flatten().unique().to_numpy()
        )
        for positions, _ in batches.matches(index, keys.ravel()):
            mask[positions] = True
        return mask.reshape(keys.shape)

    def located(
        self, first: np.ndarray, /, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        """Build a batch with the document key of each word in `first`, followed by `columns`."""
        key = {
            name: self.rows[name].take(self.words.rows[first]) for name in DOCUMENT_KEY
        }
        return pa.record_batch(key | columns)


@stores_result
def _find_key_collisions(
    texts: DataFrame, min_words: int, similarity: Similarity
) -> DataFrame:
    """Return the colliding band and anchor `keys` for each `holder` (hashed document key).

    Each chunk emits every distinct key once to detect collisions across chunks. Keys that already
    collide within the chunk are marked `settled` and salted by holder to avoid skew from hot keys.
    """

    def compute_keys(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            _Chunk(batch, min_words) for batch in batches.split_batches(found)
        ):
            first, size = chunk.paragraphs()
            bands = similarity.band_keys(chunk.hashes, first, size).view(np.int64)
            band_mask = similarity.needed_bands(size)
            run_starts, anchors = chunk.runs()
            group_starts = batches.group_starts(anchors, chunk.words.rows[run_starts])
            rows = chunk.words.rows[
                np.append(
                    np.repeat(first, band_mask.sum(axis=1)), run_starts[group_starts]
                )
            ]
            keys = np.append(bands[band_mask], anchors[group_starts])
            _, unique_indices, inverse, counts = np.unique_all(keys)
            for indices, is_local_collision in [
                (unique_indices, False),
                (np.flatnonzero(counts[inverse] > 1), True),
            ]:
                columns = {
                    "holder": chunk.rows["holder"].take(rows[indices]),
                    "key": keys[indices],
                }
                yield pa.record_batch(
                    columns | {"settled": np.full(len(indices), is_local_collision)}
                )

    keys = texts.select("holder", "text").mapInArrow(
        compute_keys, "holder long, key long, settled boolean"
    )
    salted = keys.withColumn("salt", when(col("settled"), col("holder"))).drop(
        "settled"
    )
    flagged = salted.withColumn(
        "met", count("*").over(Window.partitionBy("key", "salt")) > 1
    )
    collisions = flagged.filter("met OR salt IS NOT NULL")
    return collisions.groupBy("holder").agg(collect_set("key").alias("keys"))


@stores_result
def _find_duplicate_paragraphs(
    suspects: DataFrame, min_words: int, similarity: Similarity
) -> DataFrame:
    """Locate paragraphs whose cluster appears in an earlier document, and its first occurrence."""

    def extract_paragraphs(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            _Chunk(batch, min_words) for batch in batches.split_batches(found)
        ):
            words, (first, size) = chunk.words, chunk.paragraphs()
            bands = similarity.band_keys(chunk.hashes, first, size).view(np.int64)
            collides = chunk.colliding(bands) & similarity.needed_bands(size)
            counts = collides.sum(axis=1)
            first, last = first[counts > 0], (first + size - 1)[counts > 0]
            texts = [
                words.data[start:end]
                for start, end in zip(words.starts[first], words.ends[last])
            ]
            rows = words.rows[first]
            yield chunk.located(
                first,
                holder=chunk.rows["holder"].take(rows),
                first=first - words.first[rows],
                stop=last + 1 - words.first[rows],
                words=np.diff(words.first)[rows],
                **words.span(first, last),
                **chunk.neighbours(np.flatnonzero(counts)),
                text=pa.array(texts, pa.binary()),
                buckets=batches.list_array(
                    batches.sizes_to_offsets(counts[counts > 0]), bands[collides]
                ),
            )

    schema = (
        f"{DOCUMENT_KEY_SCHEMA}, holder bigint, first bigint, stop bigint, words bigint, start int, "
        "end int, before array<int>, after array<int>, text binary, buckets array<bigint>"
    )
    paragraphs = materialize(
        suspects.mapInArrow(extract_paragraphs, schema).withColumn(
            "node", xxhash64("text")
        )
    )
    distinct = paragraphs.groupBy("node", "text", "buckets").agg(
        count("*").alias("copies")
    )
    components = cluster_paragraphs(materialize(distinct), similarity)
    occurrences = paragraphs.select(
        *LOCATION_COLUMNS, "holder", "before", "after", "node"
    )
    clustered = salted_lookup_join(
        occurrences, components, ["node"], spread_by=DOCUMENT_KEY
    )
    clustered = clustered.withColumn("component", coalesce("component", "node"))
    occurrence = struct("doc_id", "first", "stop", "holder", "before", "after")
    earliest = F.min(when(isnotnull("doc_id"), occurrence))
    duplicates = _filter_later_occurrences(
        materialize(clustered), ["component"], earliest.alias("earliest")
    )
    return duplicates.select(
        *LOCATION_COLUMNS,
        "holder",
        col("earliest.holder").alias("source"),
        col("earliest.first").alias("source_first"),
        col("earliest.stop").alias("source_stop"),
        arrays_overlap("before", "earliest.before").alias("alike_before"),
        arrays_overlap("after", "earliest.after").alias("alike_after"),
    )


@stores_result
def _find_duplicate_runs(suspects: DataFrame, min_words: int) -> DataFrame:
    """Find runs with colliding anchors that also appear in an earlier document.

    Consecutive runs with the same anchor are shuffled as one row, and a single task compares all
    runs of an anchor. Skewed anchors, which have too many runs or more rows than an average shuffle
    partition, are exploded and aggregated per run instead.
    """

    def extract_runs(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            _Chunk(batch, min_words) for batch in batches.split_batches(found)
        ):
            first, anchors = chunk.runs()
            collides = chunk.colliding(anchors)
            first = first[collides]
            anchors = anchors[collides]
            hashes = batches.window_hashes(chunk.hashes, min_words)[first].view(
                np.int64
            )
            runs = {"run": hashes, **chunk.words.span(first, first + min_words - 1)}
            group_starts = batches.group_starts(anchors, first - np.arange(len(first)))
            offsets = np.append(group_starts, len(first))
            list_columns = {
                name: batches.list_array(offsets, values)
                for name, values in runs.items()
            }
            yield chunk.located(
                first[group_starts], anchor=anchors[group_starts], **list_columns
            )

    schema = f"{DOCUMENT_KEY_SCHEMA}, anchor bigint, run array<bigint>, start array<int>, end array<int>"
    run_groups = materialize(
        suspects.mapInArrow(extract_runs, schema).withColumn("size", F.size("run"))
    )
    exceeds_avg_partition = count("*") > run_groups.count() / get_shuffle_partitions(
        run_groups
    )
    anchor_skew = run_groups.groupBy("anchor").agg(
        (exceeds_avg_partition | (F.sum("size") > TASK_RUNS)).alias("crowded")
    )
    flagged = salted_lookup_join(
        run_groups,
        materialize(anchor_skew.filter("crowded")),
        ["anchor"],
        spread_by=DOCUMENT_KEY,
    )

    exploded_runs = inline(arrays_zip("run", "start", "end"))
    skewed = materialize(
        flagged.filter("crowded").select(*DOCUMENT_KEY, "anchor", exploded_runs)
    )
    non_skewed = (
        flagged.filter("crowded IS NULL")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    duplicates = non_skewed.mapInArrow(
        _compare_runs, f"{DOCUMENT_KEY_SCHEMA}, start int, end int"
    )
    return duplicates.unionByName(_filter_later_occurrences(skewed, ["anchor", "run"]))


def _compare_runs(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_group(found, "anchor"):
        row_indices = np.repeat(np.arange(len(batch)), batches.lengths(batch["run"]))
        ranks = pc.rank(batch["doc_id"], tiebreaker="dense").to_numpy()[row_indices]
        unique_runs, run_indices = np.unique_inverse(batch["run"].flatten().to_numpy())
        min_ranks = np.full(len(unique_runs), len(batch), ranks.dtype)
        np.minimum.at(min_ranks, run_indices, ranks)

        duplicates = np.flatnonzero(ranks > min_ranks[run_indices])
        group_starts = batches.group_starts(
            row_indices[duplicates], duplicates - np.arange(len(duplicates))
        )
        first, last = (
            duplicates[group_starts],
            duplicates[np.roll(group_starts, -1) - 1],
        )
        starts = batch["start"].flatten().take(first)
        ends = batch["end"].flatten().take(last)
        key = {name: batch[name].take(row_indices[first]) for name in DOCUMENT_KEY}
        yield pa.record_batch(key | {"start": starts, "end": ends})


def _filter_later_occurrences(
    occurrences: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Keep materialized rows whose keys occur at a lower `doc_id`; swap keys for `aggregates`."""
    in_multiple_docs = (F.min("doc_id") < F.max("doc_id")) | bool_or(isnull("doc_id"))
    owner = when(in_multiple_docs, F.min("doc_id")).alias("owner")
    owners = (
        occurrences.groupBy(*keys).agg(owner, *aggregates).filter(isnotnull("owner"))
    )
    joined = salted_lookup_join(
        occurrences, owners, keys, "inner", spread_by=DOCUMENT_KEY
    )
    return joined.filter("NOT doc_id <=> owner").drop(*keys, "owner")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, deduplicated against earlier ones, and the removed spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans = coalesce("found.spans", empty_spans())
    return with_findings(docs, repeated_spans(docs), "found").select(
        "doc_id",
        (F.size(spans) > 0).alias("has_repeats"),
        span_length(spans).alias("removed_chars"),
        spans.alias("removed_spans"),
        replace_spans(col("text"), spans).alias("text"),
    )
