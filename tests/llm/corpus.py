"""Helpers for small test corpora. All texts are synthetic, and some are deliberately malformed."""

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

Documents = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n",
        "\t\r\n\x0b\x0c",
        "one",
        "Two words",
        "a\x00b c\x1cd\x85e\xa0f  g",
    ),
    *(
        "ÉCOLE École éCOLE İ ΟΔΟΣ ẞ K",
        "𠮷野家 🙂🙂 日本語の文",
        "é ́x",
        "it's  'll   x\n\n y ",
    ),
    *("<|endoftext|> a<|startoftext|>.", "x" * 3_000, "\xa0  \n　 z,,. 12,5 a.b"),
]
# Column names that the operators use internally or that need quoting.
CONFLICTING_COLUMNS = (
    "checksum",
    "_found0",
    "_FOUND1",
    "found",
    "key",
    "row",
    "index",
    "count",
    "a.b",
    "x y",
)

_SYLLABLES = [
    "an",
    "ble",
    "ch",
    "do",
    "er",
    "fü",
    "Gi",
    "hé",
    "in",
    "jo",
    "ka",
    "lu",
    "ñe",
    "Öl",
]
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def mutate_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = generate_text(rng, 1)
    return " ".join(words)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_doc_ids(texts: Iterable[str | None]) -> Documents:
    """Assign the texts random, non-contiguous IDs that may be positive or negative."""
    texts = list(texts)
    return list(
        zip(
            random.Random(0).sample(range(-len(texts), 9 * len(texts)), len(texts)),
            texts,
        )
    )


def with_edge_case_rows(docs: Documents) -> Documents:
    """Append a duplicate row, a duplicate ID with different text, and two rows with null IDs."""
    return [*docs, docs[0], (docs[1][0], docs[2][1]), (None, docs[3][1]), (None, None)]


def arrow(docs: Documents, id_column: str = "doc_id") -> pa.Table:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, doc)) for doc in docs], schema)


def make_documents_df(
    spark: SparkSession, docs: Documents, id_column: str = "doc_id"
) -> DataFrame:
    return spark.createDataFrame(arrow(docs, id_column)).coalesce(3)


def write_tables(
    data_dir, documents: Documents, benchmark: Documents = (), labels=()
) -> str:
    pq.write_table(arrow(documents), data_dir / "documents.parquet")
    pq.write_table(arrow(benchmark, "item_id"), data_dir / "benchmark.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    rows = [dict(zip(schema.names, label)) for label in labels]
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / "labels.parquet")
    return str(data_dir)


def read_documents(data_dir, table: str = "documents") -> Documents:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a Counter of nested tuples for order-independent comparison."""

    def to_hashable(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_result(df: DataFrame, schema: str, expected: Iterable) -> None:
    assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == schema
    assert to_multiset(df) == to_multiset(expected)


def assert_rewrites(
    spark: SparkSession, operator, docs: Documents, expected: Documents
) -> None:
    """Assert that the operator returns `expected` and preserves extra columns of any name."""
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    input_df = make_documents_df(spark, docs).select(
        "*", length("text").alias("n_chars"), *extra_columns
    )
    result_df = operator(input_df)
    assert result_df.dtypes == input_df.dtypes
    expected_rows = [
        (i, text, None if text is None else len(text), *CONFLICTING_COLUMNS)
        for i, text in expected
    ]
    assert to_multiset(result_df) == to_multiset(expected_rows)


def find_connected_components(nodes: Iterable, has_edge) -> dict:
    """Map each node to its connected component using pairwise comparison."""
    components: list[set] = []
    for node in set(nodes):
        adjacent = [
            comp for comp in components if any(has_edge(node, other) for other in comp)
        ]
        components = [comp for comp in components if comp not in adjacent] + [
            {node}.union(*adjacent)
        ]
    return {node: frozenset(comp) for comp in components for node in comp}


def spans_of(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open (start, end) spans."""
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def remove_spans(
    text: str | None, spans: Iterable[tuple[int, int]], replacement: str = ""
) -> str | None:
    for start, end in sorted(spans, reverse=True):
        text = text[:start] + replacement + text[end:]
    return text
