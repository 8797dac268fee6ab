"""Row numbering and lag/lead that avoid sorting a whole table or a large group in a single task."""

import re
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    first,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from rollbook.operators.skew import estimate_hot_keys, key_hash
from rollbook.storage.scratch import materialize

_SLICE = "_slice"
_INDEX = "_index"
_FILE_INDEX = "_file"
_OFFSET = "_start"
_PAYLOAD = "_carried"
# The low bits of monotonically_increasing_id hold the row index within a partition.
_INDEX_MASK = 2**33 - 1


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based global row number as column `name`. `order_by` must define a total order.

    Each task sorts and numbers one range partition, then the sizes of the preceding partitions are
    added as an offset. The partitions are materialized in between, because Spark resamples the
    range boundaries for each job.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index = monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    partitioned = materialize(
        sorted_df.withColumns({_SLICE: spark_partition_id(), _INDEX: index})
    )

    # Safe to collect: one row per shuffle partition.
    sizes = dict(partitioned.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col(_SLICE)
    ]
    return partitioned.withColumn(name, offset + col(_INDEX)).drop(_SLICE, _INDEX)


def with_file_order_row_number(
    scan: DataFrame,
    index_in_file: Column,
    name: str,
    file_column: str = "_metadata.file_name",
) -> DataFrame:
    """Add a 1-based row number across files, in storage order, as column `name`.

    Files are ordered by `file_column`, and `index_in_file` is the 0-based row index within each
    file. The rows are not sorted.
    """
    indexed = scan.withColumns(
        {_FILE_INDEX: col(file_column).cast("string"), _INDEX: index_in_file}
    )
    # Safe to collect: one row per file, like the file listing Spark already keeps for the scan.
    sizes = dict(indexed.groupBy(_FILE_INDEX).count().collect())
    files = sorted(sizes, key=_natural_sort_key)
    offsets = list(accumulate(map(sizes.get, files), initial=1))[:-1]
    offset_table = pa.table(
        {
            _FILE_INDEX: pa.array(files, pa.string()),
            _OFFSET: pa.array(offsets, pa.int64()),
        }
    )
    joined = indexed.join(scan.sparkSession.createDataFrame(offset_table), _FILE_INDEX)
    return joined.withColumn(name, col(_OFFSET) + col(_INDEX)).drop(
        _FILE_INDEX, _OFFSET, _INDEX
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str] = (),
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add each row's position and neighbours within its key, in the ascending total order `order_by`.

    Adds `place`, a 1-based row number, and the structs `first`, `previous` and `next`, which hold
    the `order_by` and `values` columns of those rows. Keys must not be null.

    Non-skewed keys use a single window. Hot keys are range-partitioned across tasks, and each range
    is joined to the boundary values of the ranges around it. If `like` is given, hot keys are
    estimated from it, as in `salted_lookup_join`.
    """
    row_struct = struct(*order_by, *values)
    hot_keys = estimate_hot_keys(df if like is None else like, keys)
    if not hot_keys:
        return df.withColumns(_neighbour_columns(keys, order_by, row_struct))

    is_hot = key_hash(keys).isin(list(hot_keys))
    ranges = df.filter(is_hot).repartitionByRange(*keys, *order_by)
    partitioned = materialize(ranges.withColumn(_SLICE, spark_partition_id()))
    boundaries = col(_PAYLOAD)
    hot_rows = (
        partitioned.withColumns(
            _neighbour_columns([*keys, _SLICE], order_by, row_struct)
        )
        # Safe to broadcast: at most one row per hot key plus one per shuffle partition.
        .join(
            broadcast(_summarize_other_ranges(partitioned, keys, row_struct)),
            [*keys, _SLICE],
        )
        .withColumns(
            {
                "place": col("place") + coalesce(boundaries["rows_before"], lit(0)),
                "first": coalesce(boundaries["first"], "first"),
                "previous": coalesce("previous", boundaries["previous"]),
                "next": coalesce("next", boundaries["next"]),
            }
        )
        .drop(_SLICE, _PAYLOAD)
    )
    return (
        df.filter(~is_hot)
        .withColumns(_neighbour_columns(keys, order_by, row_struct))
        .unionByName(hot_rows)
    )


def _neighbour_columns(
    keys: Sequence[str], order_by: Sequence[str], row_struct: Column
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return {
        "place": row_number().over(window).cast("bigint"),
        "first": first(row_struct).over(window),
        "previous": lag(row_struct).over(window),
        "next": lead(row_struct).over(window),
    }


def _summarize_other_ranges(
    partitioned: DataFrame, keys: Sequence[str], row_struct: Column
) -> DataFrame:
    """For each key and range, return the row offset and boundary rows from the key's other ranges."""
    range_stats = partitioned.groupBy(*keys, _SLICE).agg(
        count("*").alias("_size"),
        F.min(row_struct).alias("_head"),
        F.max(row_struct).alias("_tail"),
    )
    window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    boundaries = struct(
        F.sum("_size").over(preceding_window).alias("rows_before"),
        first("_head").over(preceding_window).alias("first"),
        lag("_tail").over(window).alias("previous"),
        lead("_head").over(window).alias("next"),
    )
    return range_stats.select(*keys, _SLICE, boundaries.alias(_PAYLOAD))


def _natural_sort_key(file_name: str) -> list[int | str]:
    """Return a natural sort key, so that part-99999 sorts before part-100000."""
    tokens = re.split("([0-9]+)", file_name)
    return [int(token) if i % 2 else token for i, token in enumerate(tokens)]
