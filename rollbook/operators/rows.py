"""Helpers for deduplicating, filtering and unioning rows.

Every shuffle here is preceded by partial aggregation, so each task emits a single row per key,
even for a hot key.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)


def fill_null_strings(df: DataFrame) -> DataFrame:
    """Replace null strings with '', the canonical blank value that the operators expect."""
    return df.na.fill("")


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union `tables` by column name, filling missing and null strings with ''."""
    return fill_null_strings(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    )


def widen_schema(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Widen `df` to the columns and types it would have after a union with `reference`."""
    return union_tables(reference.filter(lit(False)), df)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the largest `order_by` value."""
    return _deduplicate(max_by, df, keys, order_by)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the smallest `order_by` value."""
    return _deduplicate(min_by, df, keys, order_by)


def drop_existing_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the rows whose key appears in `existing`. `df` must be unique by `keys`.

    This avoids an anti join, which Spark may push below the aggregation that deduplicated `df`.
    If `existing` were then too large to broadcast, all rows of a hot key would go to one task.
    """
    existing_keys = existing.select(*keys).distinct().withColumn("_known", lit(True))
    return (
        df.join(existing_keys, list(keys), "left")
        .filter(isnull("_known"))
        .drop("_known")
    )


def find_new_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Return the keys in `df` but not in `existing`, each with its maximum `order_column` value.

    `order_column` must not be null. A single aggregation over both tables avoids a join or a sort.
    """
    combined = union_tables(df.select(*keys, order_column), existing.select(*keys))
    max_if_new = when(bool_and(isnotnull(order_column)), F.max(order_column))
    return (
        combined.groupBy(*keys)
        .agg(max_if_new.alias(order_column))
        .filter(isnotnull(order_column))
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without triggering predicate pushdown.

    Spark pushes a regular filter below projections by inlining their expressions once per
    reference. Generators are not pushed down, so using one evaluates each expression only once.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(0))))).drop("_kept")


def max_or_zero(df: DataFrame, column: str) -> Column:
    """Return a scalar subquery for the maximum of `column`, or 0 if it has no non-null values."""
    # The filter lets the scan skip files in which the column is all null.
    return df.filter(isnotnull(column)).select(coalesce(F.max(column), lit(0))).scalar()


def checksum() -> Column:
    """Return an order-independent checksum aggregate. Collisions are possible but very unlikely."""
    # Hashing the columns directly would skip nulls and miss a value that moves between columns.
    total = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20)"))
    return F.hex(xxhash64(total)).alias("checksum")


def _deduplicate(
    agg_func: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(agg_func(values, order_by).alias("_kept"))
    return deduplicated.select("*", "_kept.*").select(*df.columns)
