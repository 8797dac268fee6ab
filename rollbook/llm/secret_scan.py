"""Secret scanning: detect and mask passwords, keys and tokens.

Each rule's regex is compiled to a Boolean trigram query. Intersecting posting lists leaves few
candidates, and the regex runs only on those. A rule with no required trigrams runs on all texts.

The index is partitioned by document into segments of a few megabytes of text, so neither frequent
trigrams nor searches require a shuffle. A one-off scan builds each segment on the fly.
`build_index` produces segments that can be persisted, to rescan a corpus whenever rules change.

Null text is treated as empty. Each row is scanned independently, regardless of its `doc_id`.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, size, transform

from rollbook.llm import batches
from rollbook.llm.columns import array_sha256, merge_spans, replace_spans
from rollbook.llm.documents import with_text
from rollbook.llm.trigrams import Postings, trigram_query
from rollbook.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    Matches are leftmost and non-overlapping, and character classes are ASCII-only. A match whose
    `group` is shorter than `min_length` characters is discarded, but still consumes its text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented formats of some widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]+-----)?",
    ),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}|\bgithub_pat_\w{22,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer +[\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)

_FINDINGS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each document's `doc_id` and `secrets`, an array of (`kind`, `start`, `end`) spans.

    Spans cover the full match, use code point offsets, and are sorted by start, then rule order.
    """
    return docs.select("doc_id", _secrets_column(rules).alias("secrets"))


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in `text` with `mask`, merging overlapping secrets into one span."""
    return with_text(
        docs, replace_spans(col("text"), merge_spans(_secrets_column(rules)), mask)
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Build a trigram index with one row per segment: `doc_ids`, `texts`, `trigrams`, `postings`."""

    def build_segments(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_batches(record_batches):
            postings = Postings.of(batch["text"])
            columns = [batch["doc_id"], batch["text"], postings.trigrams, postings.rows]
            list_columns = [
                batches.list_array([0, len(column)], column) for column in columns
            ]
            yield pa.record_batch(
                list_columns, ["doc_ids", "texts", "trigrams", "postings"]
            )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        build_segments,
        "doc_ids array<bigint>, texts array<string>, trigrams array<int>, "
        "postings array<array<int>>",
    )


def search_index(index: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Search an index from `build_index`, returning the same result as `find_secrets`."""
    scanner = _Scanner(rules)

    def search_segments(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for segment in zip(*batch.columns):
                doc_ids, texts, trigrams, posting_lists = (
                    cell.values for cell in segment
                )
                secrets = scanner.search(
                    texts, Postings(trigrams.to_numpy(), posting_lists, len(texts))
                )
                yield pa.record_batch({"doc_id": doc_ids, "secrets": secrets})

    segments_df = index.select("doc_ids", "texts", "trigrams", "postings")
    return segments_df.mapInArrow(
        search_segments, f"doc_id bigint, secrets {_FINDINGS_SCHEMA}"
    )


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = list(rules)
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.queries = [trigram_query(rule.pattern) for rule in rules]

    @cached_property
    def asked_for(self) -> np.ndarray:
        trigram_mask = np.zeros(2**24, np.bool_)
        trigram_mask[[code for query in self.queries for code in query.trigrams()]] = (
            True
        )
        return trigram_mask

    def scan(self, texts: pa.Array) -> pa.ListArray:
        return self.search(texts, Postings.of(texts, only=self.asked_for))

    def search(self, texts: pa.Array, postings: Postings) -> pa.ListArray:
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        spans = sorted(
            (row, match.start(), rule_index, match.end())
            for rule_index, rule in enumerate(self.rules)
            for row in postings.candidates(self.queries[rule_index]).tolist()
            for match in self.patterns[rule_index].finditer(
                encoded_texts[row].decode(errors="replace")
            )
            if match.end(rule.group) - match.start(rule.group) >= rule.min_length
        )
        rows, starts, rule_indices, ends = np.array(spans, np.int32).reshape(-1, 4).T
        kinds = pa.array([rule.kind for rule in self.rules], pa.string()).take(
            rule_indices
        )
        secrets = batches.struct_array(kind=kinds, start=starts, end=ends)
        return batches.lists_by_row(rows, secrets, len(texts))


def _secrets_column(rules: Sequence[SecretRule]) -> Column:
    return batches.chunked_udf(_Scanner(rules).scan, _FINDINGS_SCHEMA)("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `BASE_RULES` match counts and digest, plus all its secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        array_sha256(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
    )
