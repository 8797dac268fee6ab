"""Review: merge reviewer findings into the ledger and detect the resulting changes.

Findings arrive as edits or lookups. Edits are keyed by ledger row, and a null value leaves the
existing value unchanged. Lookups are keyed by person and overwrite all five lookup columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from rollbook.functions.logs import true_condition_names
from rollbook.operators.rows import (
    fill_null_strings,
    keep_last,
    union_tables,
    widen_schema,
)
from rollbook.operators.rules import is_new, is_settled
from rollbook.operators.skew import salted_lookup_join
from rollbook.schema import LOOKUP_COLUMNS, PERSON_KEY

FINDING = "_finding"
OUTCOME = "_outcome"
CONFLICTS = "_conflicts"


def finding_struct() -> Column:
    """Pack the `removed` flag and the lookup columns into a struct for joining to the ledger."""
    removed = col("removed").eqNullSafe(True).alias("removed")
    return struct(removed, *LOOKUP_COLUMNS).alias(FINDING)


def is_removed() -> Column:
    return col(FINDING)["removed"].eqNullSafe(True)


def with_finding_applied(df: DataFrame) -> DataFrame:
    """Overwrite each lookup column with the joined finding's value, where that is not null."""
    return df.withColumns(
        {name: coalesce(col(FINDING)[name], name) for name in LOOKUP_COLUMNS}
    )


def apply_findings(joined: DataFrame) -> DataFrame:
    """Drop rows whose joined finding marks them as removed, and apply the findings to the rest."""
    return with_finding_applied(joined.filter(~is_removed())).drop(FINDING)


def aggregate_edits_by_row(edits: DataFrame) -> DataFrame:
    """Return an arbitrary finding per edited row, flagged `contested` if it has multiple edits."""
    return (
        edits.filter(col("row_id").isNotNull())
        .groupBy("row_id")
        .agg(
            (F.min("edit_id") != F.max("edit_id")).alias("contested"),
            any_value(finding_struct()).alias(FINDING),
        )
    )


def apply_edits(ledger: DataFrame, edits: DataFrame, flag_column: str) -> DataFrame:
    """Apply each edit that is the only one for its row, and flag the edited rows in `flag_column`."""
    uncontested = (
        aggregate_edits_by_row(edits)
        .filter(~col("contested"))
        .select("row_id", FINDING)
    )
    joined = ledger.join(uncontested, "row_id", "left").withColumn(
        flag_column, isnotnull(FINDING)
    )
    return apply_findings(joined).select(*ledger.columns, flag_column)


def get_rejected_edits(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the edits that `apply_edits` skips, deduplicated by `edit_id`, with a `reason`."""
    ledger_ids = ledger.select("row_id", lit(True).alias("present"))
    row_reason = when(isnull("present"), "unknown_row").when(
        col("contested"), "conflict"
    )
    rejected_ids = (
        aggregate_edits_by_row(edits)
        .join(ledger_ids, "row_id", "left")
        .select("row_id", row_reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
    unique_edits = edits.dropDuplicates(["edit_id"])
    joined = salted_lookup_join(
        unique_edits, rejected_ids, ["row_id"], spread_by="edit_id", like=edits
    )
    edit_reason = when(isnull("row_id"), "no_row_id").otherwise(col("reason"))
    return joined.select(*edits.columns, edit_reason.alias("reason")).filter(
        isnotnull("reason")
    )


def join_stale_edits(
    current: DataFrame, snapshot: DataFrame, edits: DataFrame
) -> DataFrame:
    """Join each current row to the non-conflicting part of its edit, made against `snapshot`.

    A value that has changed since the snapshot is preserved, and a row with any such value is not
    removed. `CONFLICTS` lists the changes rejected for this reason. `OUTCOME` is `untouched`,
    `applied`, `conflict`, or `person_changed` if the edit is ignored because the person key changed.
    """
    uncontested = (
        aggregate_edits_by_row(edits)
        .filter(~col("contested"))
        .select("row_id", FINDING)
    )
    base_rows = snapshot.select(
        "row_id", struct(*PERSON_KEY, *LOOKUP_COLUMNS).alias("_seen")
    )
    base, edit = col("_seen"), col(FINDING)
    same_person = least(*(base[name] == col(name) for name in PERSON_KEY))
    unchanged = {name: base[name] == col(name) for name in LOOKUP_COLUMNS}
    removable = least(*unchanged.values())

    conflict_checks = {"removed": is_removed() & ~removable}
    conflict_checks |= {
        c: ~is_removed() & ~same & (edit[c] != col(c)) for c, same in unchanged.items()
    }
    conflicts = true_condition_names(
        {name: same_person & check for name, check in conflict_checks.items()}
    )
    outcome = (
        when(edit.isNull(), "untouched")
        .when(~same_person, "person_changed")
        .when(size(conflicts) > 0, "conflict")
        .otherwise("applied")
    )
    updates = (
        when(~is_removed() & same, edit[name]).alias(name)
        for name, same in unchanged.items()
    )
    applicable = when(
        same_person, struct((is_removed() & removable).alias("removed"), *updates)
    )
    joined = current.join(uncontested.join(base_rows, "row_id"), "row_id", "left")
    result_columns = {OUTCOME: outcome, CONFLICTS: conflicts, FINDING: applicable}
    return joined.withColumns(result_columns).select(*current.columns, *result_columns)


def get_latest_lookups(lookups: DataFrame) -> DataFrame:
    """Return the latest finding for each person."""
    findings = fill_null_strings(lookups).select(
        *PERSON_KEY, "lookup_id", finding_struct()
    )
    return keep_last(findings, PERSON_KEY, "lookup_id").drop("lookup_id")


def join_new_rows_to_findings(
    ledger: DataFrame, findings: DataFrame, *, like: DataFrame | None = None
) -> DataFrame:
    """Left join the ledger's new rows to the findings from `get_latest_lookups` on the person key.

    If `like` is given, hot keys are estimated from it, as in `salted_lookup_join`.
    """
    new_rows = fill_null_strings(ledger.filter(is_new()))
    joined = salted_lookup_join(
        new_rows, findings, PERSON_KEY, spread_by="row_id", like=like
    )
    return joined.select(*ledger.columns, FINDING)


def has_lookup_changes(joined: DataFrame) -> bool:
    """Return whether `apply_findings` would remove a row or change a value."""
    changed = (col(FINDING)[name] != col(name) for name in LOOKUP_COLUMNS)
    return not joined.filter(greatest(is_removed(), *changed)).isEmpty()


def apply_lookups(ledger: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the full ledger with lookups applied to new rows. Settled rows are not shuffled."""
    joined = join_new_rows_to_findings(ledger, get_latest_lookups(lookups))
    return union_tables(ledger.filter(is_settled()), apply_findings(joined))


def diff_schemas(before: DataFrame, after: DataFrame) -> list[str]:
    """Return the names of columns that exist in only one table or differ in type."""
    return sorted({name for name, _ in set(before.dtypes) ^ set(after.dtypes)})


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per `added`, `deleted` or `edited` `row_id`, listing any edited columns.

    Row order is ignored and null strings equal ''. A column missing from one side is treated as
    blank, and a column whose type differs is compared as a string.
    """
    type_mismatches = (
        set(diff_schemas(before, after)) & set(before.columns) & set(after.columns)
    )
    string_casts = {name: col(name).cast("string") for name in type_mismatches}
    before = before.withColumns(string_casts)
    after = after.withColumns(string_casts)
    value_columns = sorted({*before.columns, *after.columns} - {"row_id"})

    def pack_values(df: DataFrame, other: DataFrame, name: str) -> DataFrame:
        return widen_schema(df, other).select(
            "row_id", struct(*value_columns).alias(name)
        )

    old, new = col("old"), col("new")
    joined = pack_values(before, after, "old").join(
        pack_values(after, before, "new"), "row_id", "full"
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "deleted").otherwise("edited")
    )
    in_both = old.isNotNull() & new.isNotNull()
    changed_columns = true_condition_names(
        {c: in_both & ~old[c].eqNullSafe(new[c]) for c in value_columns}
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "row_id",
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
    )


def has_changed(before: DataFrame, after: DataFrame) -> bool:
    """Return whether two ledger snapshots differ in schema or content.

    A checksum of the ids and the short lookup columns detects nearly every review, while reading
    little data and avoiding a join. If the checksums match, full rows are compared, so the result
    is exact.
    """
    if diff_schemas(before, after):
        return True
    checksum_columns = [
        name for name in LOOKUP_COLUMNS if name != "notes" and name in before.columns
    ]
    # Rows present in both snapshots cancel out under XOR.
    checksum = bit_xor(xxhash64("row_id", *checksum_columns))
    if union_tables(before, after).select(checksum).first()[0]:
        return True
    return not diff_rows(before, after).isEmpty()
