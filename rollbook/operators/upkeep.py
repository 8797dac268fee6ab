"""Ledger maintenance: parse worksheets, upsert another ledger's rows and deduplicate identities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    struct,
    when,
)

from rollbook.functions.cells import (
    is_blank,
    is_unparseable,
    iso_date,
    typed,
    whole_number,
)
from rollbook.operators.intake import APPEND_ORDER
from rollbook.operators.ordering import with_global_row_number
from rollbook.operators.rows import (
    drop_existing_keys,
    fill_null_strings,
    max_or_zero,
    keep_last,
    union_tables,
)
from rollbook.operators.skew import salted_lookup_join, materialize_unless_small
from rollbook.policy import CURRENT, Policy
from rollbook.schema import LOOKUP_COLUMNS


def parse_sheet_rows(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a worksheet of string cells into typed ledger rows and rejected rows with a `reason`.

    A row is rejected if its `number` is neither blank nor an integer, since other records may
    reference it. An unparseable date just becomes null.
    """
    is_valid = is_blank("number") | whole_number("number").isNotNull()
    accepted = sheet.filter(is_valid).withColumns(
        {"number": whole_number("number"), "processed": iso_date("processed")}
    )
    rejected = sheet.filter(~is_valid).withColumn("reason", lit("unreadable_number"))
    return (
        fill_null_strings(accepted.withColumnRenamed("sheet_row", "row_id")),
        rejected,
    )


def merge_sheet(
    ledger: DataFrame, sheet: DataFrame, status_column: str, policy: Policy = CURRENT
) -> DataFrame:
    """Upsert another ledger's worksheet, using its last row for each identity.

    Matched rows have their blank lookup columns filled in, and new identities are appended and
    numbered. `status_column` records whether each row was `inserted`, `updated` or `unchanged`.
    """
    keys = policy.identity
    keyed_rows = fill_null_strings(sheet).drop("number").filter(concat(*keys) != "")
    source = keep_last(keyed_rows, keys, "sheet_row")

    source_lookups = source.select(*keys, struct(*LOOKUP_COLUMNS).alias("_offered"))
    filled_columns = {
        name: coalesce(when(col(name) == "", col("_offered")[name]), name)
        for name in LOOKUP_COLUMNS
    }
    is_updated = array(*filled_columns.values()) != array(*LOOKUP_COLUMNS)
    existing_rows = (
        salted_lookup_join(ledger, source_lookups, keys, spread_by="row_id")
        .withColumn(status_column, when(is_updated, "updated").otherwise("unchanged"))
        .withColumns(filled_columns)
        .select(*ledger.columns, status_column)
    )

    unmatched = drop_existing_keys(source, ledger, keys)
    new_rows = with_global_row_number(
        unmatched, [*APPEND_ORDER, "sheet_row"], "_place"
    ).withColumns(
        {
            "row_id": max_or_zero(ledger, "row_id") + col("_place"),
            "number": max_or_zero(ledger, "number") + col("_place"),
            "processed": iso_date("processed"),
            status_column: lit("inserted"),
        }
    )
    return union_tables(
        existing_rows,
        cast_to_ledger_types(new_rows.drop("_place", "sheet_row"), ledger),
    )


def cast_to_ledger_types(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cast string columns to their ledger types. Unparseable values become null."""
    dtypes = get_columns_to_cast(df, ledger)
    return df.withColumns(
        {name: typed(col(name), dtype) for name, dtype in dtypes.items()}
    )


def find_cast_failures(df: DataFrame, ledger: DataFrame, id_column: str) -> DataFrame:
    """Return each `text` value that `cast_to_ledger_types` cannot parse, by row and `column_name`."""
    dtypes = get_columns_to_cast(df, ledger)
    invalid_values = (
        when(is_unparseable(c, dtype), col(c)).alias(c) for c, dtype in dtypes.items()
    )
    unpivoted = df.select(id_column, *invalid_values).unpivot(
        id_column, None, "column_name", "text"
    )
    return unpivoted.filter(isnotnull("text"))


def get_columns_to_cast(df: DataFrame, ledger: DataFrame) -> dict[str, str]:
    """Return the ledger type of each column that is a string in `df` but not in the ledger."""
    string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
    return {
        name: dtype
        for name, dtype in ledger.dtypes
        if name in string_columns and dtype != "string"
    }


def deduplicate_identities(
    ledger: DataFrame, summary_column: str, policy: Policy = CURRENT
) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into the last row for each identity and the superseded duplicates.

    Surviving rows get a `summary_column` struct summarizing all rows of their identity. Superseded
    rows get a `survivor_row_id`. Only keys are aggregated, and only duplicates are joined back.
    """

    def build_summary(row_count: Column, number: Column, processed: Column) -> Column:
        first_values = number.alias("first_number"), processed.alias("first_processed")
        return struct(row_count.alias("merged_rows"), *first_values)

    duplicates = (
        ledger.groupBy(*policy.identity)
        .agg(
            F.max("row_id").alias("survivor_row_id"),
            build_summary(count("*"), F.min("number"), F.min("processed")).alias(
                summary_column
            ),
        )
        .filter(col(summary_column)["merged_rows"] > 1)
    )
    joined = salted_lookup_join(
        ledger,
        materialize_unless_small(duplicates),
        policy.identity,
        spread_by="row_id",
    )
    is_superseded = col("row_id") < col("survivor_row_id")
    default_summary = build_summary(lit(1), col("number"), col("processed"))
    survivors = joined.filter(~is_superseded.eqNullSafe(True))
    return (
        survivors.select(
            *ledger.columns,
            coalesce(summary_column, default_summary).alias(summary_column)
        ),
        joined.filter(is_superseded).select(*ledger.columns, "survivor_row_id"),
    )
