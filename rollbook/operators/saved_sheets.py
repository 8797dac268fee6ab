"""Merge worksheets saved by a spreadsheet application back into the ledger they were exported from.

Each sheet covers the ledger rows from `first_row_id` to `last_row_id`, and its latest valid save is
used. Spreadsheet artifacts, such as `2027` for `2027.0`, a date serial number or `#NAME?`, are not
treated as edits. Neither are unparseable values in typed columns.

A record without a `row_id` is inserted as a new row. A record whose id was rounded, as in
`1.23E+03`, is matched using its person key. A row missing from its sheet is deleted, unless the
sheet has malformed records, since the row may be one of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    format_string,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    log,
    regexp_replace,
    size,
    struct,
    when,
)

from rollbook.functions.cells import (
    DateOrder,
    is_blank,
    iso_date,
    typed,
    whole_number,
    normalize_date_order,
)
from rollbook.functions.logs import true_condition_names
from rollbook.functions.text import matches
from rollbook.operators.ordering import with_global_row_number
from rollbook.operators.review import OUTCOME
from rollbook.operators.rows import max_or_zero, keep_last, union_tables
from rollbook.operators.skew import salted_lookup_join
from rollbook.schema import DATE_COLUMNS, PERSON_KEY
from rollbook.storage.scratch import materialize

SAVE_COLUMNS = ("save_id", "sheet_name", "first_row_id", "last_row_id")
CHANGED = "_changed"

# The epoch for date serial numbers, and patterns for values a spreadsheet cannot display in full.
_SPREADSHEET_EPOCH = "1899-12-30"
_CELL_ERROR_PATTERN = r"#{3,}|#(NAME\?|VALUE!|REF!|DIV/0!|NUM!|NULL!)"
_SCIENTIFIC_NOTATION_PATTERN = r"-?[0-9]\.[0-9]{2}E\+[0-9]{2}"


def merge(
    records: DataFrame, ledger: DataFrame, date_order: DateOrder
) -> tuple[DataFrame, DataFrame]:
    """Return the merged ledger and the rejected records, each with a `reason`.

    `records` is a materialized table of parsed files that includes the `SAVE_COLUMNS`. Each row's
    `OUTCOME` is `not_returned`, `unchanged`, `edited`, `added`, or `doubtful` if it was left
    unchanged because of a rejected record. `CHANGED` lists its edited columns.
    """
    value_columns = [name for name in ledger.columns if name != "row_id"]
    latest_saves, invalid_saves = _split_latest_and_invalid_saves(records)
    exported = materialize(
        _join_sheet_ranges(ledger.select("row_id", *PERSON_KEY), latest_saves)
    )
    latest_records = salted_lookup_join(
        records, latest_saves, ["save_id"], "left_semi", spread_by="record_no"
    )
    resolved = materialize(
        _resolve_row_ids(_extract_cells(latest_records, ledger.columns), exported)
    )

    by_row = resolved.filter(isnotnull("row_id")).groupBy("row_id")
    versions = by_row.agg(F.min("saved").alias("saved"), F.max("saved").alias("other"))
    saved_rows = materialize(
        versions.select("row_id", "saved", expr("saved != other AS disputed"))
    )
    malformed = resolved.filter(col("reason").isin("unreadable_id", "too_many_fields"))
    saves_with_errors = malformed.select(
        "save_id", lit(True).alias("in_doubt")
    ).distinct()
    row_states = salted_lookup_join(
        exported.drop(*PERSON_KEY), saves_with_errors, ["save_id"], spread_by="row_id"
    )
    row_states = row_states.join(saved_rows, "row_id", "left").select(
        "row_id", struct("*").alias("_sheet")
    )

    sheet = col("_sheet")
    dtypes = dict(ledger.dtypes)
    saved = when(~sheet["disputed"], sheet["saved"])
    values = {
        c: _resolve_cell_value(saved[c], col(c), c, dtypes[c], date_order)
        for c in value_columns
    }
    changed = true_condition_names(
        {c: ~col("_new")[c].eqNullSafe(col(c)) for c in value_columns}
    )
    outcome = (
        when(sheet.isNull(), "not_returned")
        .when(saved.isNull(), "doubtful")
        .when(size(CHANGED) > 0, "edited")
        .otherwise("unchanged")
    )
    retained = (
        ledger.join(row_states, "row_id", "left")
        .filter(sheet.isNull() | sheet["saved"].isNotNull() | sheet["in_doubt"])
        .withColumn(
            "_new", struct(*(value.alias(name) for name, value in values.items()))
        )
        .withColumn(CHANGED, changed)
        .select("row_id", "_new.*", outcome.alias(OUTCOME), CHANGED)
    )

    conflicting_ids = saved_rows.filter("disputed").select(
        "row_id", lit("unequal_copies").alias("reason")
    )
    conflicting_records = resolved.drop("reason").join(conflicting_ids, "row_id")
    rejected = union_tables(
        invalid_saves, resolved.filter(isnotnull("reason")), conflicting_records
    )
    return (
        union_tables(retained, _build_added_rows(resolved, ledger, date_order)).select(
            *ledger.columns, OUTCOME, CHANGED
        ),
        rejected.select("save_id", "record_no", "fields", "reason"),
    )


def _split_latest_and_invalid_saves(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest valid save per sheet, and the saves with no `row_id` column or no records."""
    is_valid = bool_or(array_contains("header", "row_id") & (col("record_no") > 0))
    saves = records.groupBy(*SAVE_COLUMNS).agg(
        is_valid.eqNullSafe(True).alias("usable")
    )
    invalid_saves = saves.filter("NOT usable").select(
        "save_id", lit(0).alias("record_no"), lit("unusable_sheet").alias("reason")
    )
    return (
        materialize(keep_last(saves.filter("usable"), ["sheet_name"], "save_id")),
        invalid_saves,
    )


def _join_sheet_ranges(df: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the rows within any sheet's range, with the `save_id` of the latest matching sheet.

    The range join is binned so it runs as an equi-join. Each range uses a bin size just large enough
    for its length, so it spans at most two bins. Each row probes its own bin for every size in use.
    """
    length = col("last_row_id").cast("double") - col("first_row_id") + 1
    bin_shift = least(4 * ceil(log(16.0, greatest(length, lit(2)))), lit(63)).cast(
        "int"
    )
    end_bins = expr(
        "array(shiftright(first_row_id, grid), shiftright(last_row_id, grid))"
    )
    binned_sheets = sheets.withColumn("grid", bin_shift).withColumn(
        "cell", explode(array_distinct(end_bins))
    )
    # Collects at most 16 rows to the driver.
    bin_shifts = lit(
        [bits for (bits,) in binned_sheets.select("grid").distinct().collect()]
    )
    binned_rows = df.withColumn("grid", explode(bin_shifts.cast("array<int>")))
    binned_rows = binned_rows.withColumn("cell", expr("shiftright(row_id, grid)"))
    candidates = binned_rows.join(binned_sheets, ["grid", "cell"])
    in_range = candidates.filter("row_id BETWEEN first_row_id AND last_row_id")
    return in_range.groupBy(*df.columns).agg(F.max("save_id").alias("save_id"))


def _extract_cells(records: DataFrame, columns: list[str]) -> DataFrame:
    """Extract the `id` and remaining cells from each non-empty record. Missing cells are null."""

    def get_cell(name: str) -> Column:
        return get("fields", array_position("header", name).cast("int") - 1).alias(name)

    non_empty = records.filter(
        (col("record_no") > 0) & (array_join("fields", "") != "")
    )
    return non_empty.select(
        "save_id",
        "record_no",
        "fields",
        (size("fields") > size("header")).alias("overlong"),
        get_cell("row_id").alias("id"),
        struct(*(get_cell(name) for name in columns if name != "row_id")).alias(
            "saved"
        ),
    )


def _resolve_row_ids(records: DataFrame, exported: DataFrame) -> DataFrame:
    """Assign each record its ledger `row_id` or a rejection `reason`. Both are null for new rows."""
    well_formed = ~col("overlong")
    by_id = exported.select("save_id", col("row_id").alias("exact"), "row_id")
    rounded_id = format_string("%.2E", col("row_id").cast("double")).alias("rounded")
    by_person = exported.groupBy("save_id", rounded_id, *PERSON_KEY).agg(
        when(count("*") == 1, F.max("row_id")).alias("recovered")
    )
    keyed = records.select(
        "*",
        when(well_formed, whole_number("id")).alias("exact"),
        when(well_formed, col("id")).alias("rounded"),
        *(f"saved.{name}" for name in PERSON_KEY),
    )
    for lookup, join_keys in [
        (by_id, ["exact"]),
        (by_person, ["rounded", *PERSON_KEY]),
    ]:
        keyed = salted_lookup_join(
            keyed, lookup, ["save_id", *join_keys], spread_by="record_no"
        )
    row_id = coalesce("row_id", "recovered")
    reason = (
        when(~well_formed, "too_many_fields")
        .when(row_id.isNotNull() | (isnotnull("id") & is_blank("id")), None)
        .when(isnotnull("exact"), "not_of_this_sheet")
        .otherwise("unreadable_id")
    )
    return keyed.select(
        "save_id",
        "record_no",
        "fields",
        "saved",
        row_id.alias("row_id"),
        reason.alias("reason"),
    )


def _build_added_rows(
    resolved: DataFrame, ledger: DataFrame, date_order: DateOrder
) -> DataFrame:
    new_records = resolved.filter(isnull("row_id") & isnull("reason"))
    numbered = with_global_row_number(new_records, ["save_id", "record_no"], "row_id")
    return numbered.select(
        (max_or_zero(ledger, "row_id") + col("row_id")).alias("row_id"),
        *(
            _resolve_cell_value(
                col("saved")[name], lit(None).cast(dtype), name, dtype, date_order
            ).alias(name)
            for name, dtype in ledger.dtypes
            if name != "row_id"
        ),
        lit("added").alias(OUTCOME),
        array().cast("array<string>").alias(CHANGED),
    )


def _resolve_cell_value(
    saved: Column, stored: Column, name: str, dtype: str, date_order: DateOrder
) -> Column:
    """Return the saved value if it is a real edit, otherwise the stored value."""
    stored_text, text = stored.cast("string"), saved
    if name in DATE_COLUMNS:
        serial_day = when(matches(saved, "[3-7][0-9]{4}"), saved.try_cast("int"))
        text = coalesce(
            date_add(lit(_SPREADSHEET_EPOCH), serial_day).cast("string"), saved
        )
        text = normalize_date_order(text, date_order)
    elif dtype != "string":
        text = regexp_replace(saved, "(?<=[0-9]),(?=[0-9]{3}(?![0-9]))", "")
    value = text if dtype == "string" else typed(text, dtype)

    if dtype.startswith("timestamp"):
        is_equivalent = left(stored_text, lit(16)) == left(
            value.cast("string"), lit(16)
        )
    elif name in DATE_COLUMNS:
        is_equivalent = iso_date(
            normalize_date_order(stored_text, date_order)
        ) == iso_date(text)
    else:
        number = _parse_number(stored_text)
        is_rounded = matches(saved, _SCIENTIFIC_NOTATION_PATTERN) & (
            format_string("%.2E", number) == saved
        )
        is_equivalent = (number == _parse_number(saved)) | is_rounded
    is_invalid = (
        saved.isNull()
        | matches(saved, _CELL_ERROR_PATTERN)
        | (value.isNull() & ~is_blank(saved))
    )
    return when((saved == stored_text) | is_invalid | is_equivalent, stored).otherwise(
        value
    )


def _parse_number(cell: Column) -> Column:
    return when(matches(cell, r"[ 0-9.eE+-]+"), cell.try_cast("double"))
