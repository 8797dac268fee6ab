"""Document keys and helpers for joining findings back to documents.

Operators that compare documents work on hashes and offsets, and join back to the text at the end.
The join key is `doc_id` plus a checksum of the text, so each finding matches the correct text even
when IDs are duplicated or null.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, struct, xxhash64
from pyspark.sql.types import IntegralType

DOCUMENT_KEY = ("doc_id", "checksum")
DOCUMENT_KEY_SCHEMA = "doc_id bigint, checksum bigint"


def document_key() -> list[Column]:
    """Return the column expressions that compute `DOCUMENT_KEY`."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("checksum"),
    ]


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for i in count() if (name := f"_found{i}") not in existing_names)


def with_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Left join `findings`, which must be unique on `DOCUMENT_KEY`, as the struct `output_col`.

    The struct is null for documents with no finding. Findings are never broadcast: they grow with
    the corpus and compress too well for their on-disk size to be a reliable estimate. A shuffle
    hash join builds on the findings and streams each partition's texts without sorting them.
    """
    finding = col(output_col)
    same_id = col("doc_id").eqNullSafe(finding["doc_id"])
    same_text = xxhash64("text") == finding["checksum"]
    finding_structs = findings.select(struct("*").alias(output_col)).hint(
        "shuffle_hash"
    )
    return docs.join(finding_structs, same_id & same_text, "left")


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if it exists as an integer column."""
    updated_docs = docs.withColumn("text", text)
    for field in docs.schema:
        if field.name == "n_chars" and isinstance(field.dataType, IntegralType):
            return updated_docs.withColumn(
                "n_chars", length("text").cast(field.dataType)
            )
    return updated_docs
