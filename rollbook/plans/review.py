"""Jobs that export the ledger for review and merge reviewer changes back in."""

from collections.abc import Sequence
from datetime import date
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from rollbook.errors import InvalidInput, VersionConflict
from rollbook.functions.cells import DateOrder
from rollbook.operators import saved_sheets
from rollbook.operators.ordering import with_global_row_number
from rollbook.operators.review import (
    CONFLICTS,
    OUTCOME,
    apply_findings,
    apply_edits,
    apply_lookups,
    get_rejected_edits,
    join_stale_edits,
)
from rollbook.operators.rows import (
    drop_existing_keys,
    fill_null_strings,
    max_or_zero,
    union_tables,
)
from rollbook.operators.upkeep import cast_to_ledger_types, find_cast_failures
from rollbook.plans.requirements import check_edits, check_lookups
from rollbook.schema import (
    ASSESS_COLUMNS,
    IDENTITY_KEY,
    INTAKE_COLUMNS,
    LOOKUP_COLUMNS,
    PERSON_KEY,
    require_columns,
)
from rollbook.sources.csv_files import list_files, parse_texts
from rollbook.sources.ledger import Ledger, Stage, create_scratch_ledger
from rollbook.sources.tables import read_table, read_tables, table_path
from rollbook.sources.versioned import Version
from rollbook.sources.worksheets import MAX_SHEET_RECORDS, WorksheetExport, read_sheets
from rollbook.storage.scratch import materialize, create_scratch_folder, scratch_scope

# Annotation column on versions written from edits: true if an accepted edit targeted the row.
EDITED = "_edited"

_WORKSHEETS_NAME = "worksheets"
# Ledger side table that maps each row in the latest export to its worksheet file.
_EXPORTED_ROWS_NAME = "handed_out"


class MissingSheetPolicy(StrEnum):
    """How to handle an exported worksheet when none of its rows are returned."""

    REFUSE = "refuse"
    KEEP = "keep"
    DELETE = "delete"


def run_export(
    spark: SparkSession,
    location: str,
    output_dir: str,
    records_per_file: int = MAX_SHEET_RECORDS,
) -> str:
    """Export the ledger under `output_dir`, sorted by `row_id`, and return the export's folder.

    Also commits a ledger version with unchanged rows to record the export. After that, streaming
    intake no longer renumbers them, and `run_sheet_review` can detect stale or missing worksheets.
    """
    ledger = Ledger(spark, location)
    export = WorksheetExport(spark, output_dir, records_per_file)
    export.publish(ledger.read().orderBy("row_id"), ledger_version=ledger.head.number)
    ledger.side_table(_EXPORTED_ROWS_NAME).publish(export.sheet_of_rows())
    ledger.seal(stage=Stage.EXPORT)
    return export.folders[0]


@scratch_scope()
def run_sheet_review(
    spark: SparkSession,
    paths: Sequence[str],
    location: str,
    dates: DateOrder = DateOrder.YMD,
    missing: MissingSheetPolicy = MissingSheetPolicy.REFUSE,
) -> Version:
    """Publish the reviewed worksheets as the next ledger version.

    Deleted rows are dropped and added rows get a new `row_id`. A worksheet with no returned rows
    was more likely omitted by mistake than emptied, so `missing` must specify how to handle it.

    Raises:
        InvalidInput: A file or column is missing, a cast fails or a `row_id` is duplicated.
        VersionConflict: The worksheets would overwrite ledger changes made since the export.
    """
    ledger = Ledger(spark, location)
    _check_export_is_current(ledger)
    ledger_df = ledger.read()
    sheet_df = read_sheets(list_files(spark, paths), ledger_df.columns, dates)
    _check_saved_sheet(sheet_df, ledger_df)

    typed_df = cast_to_ledger_types(sheet_df, ledger_df)
    row_id = col("row_id")
    max_row_id = greatest(
        max_or_zero(ledger_df, "row_id"), max_or_zero(typed_df, "row_id")
    )
    added_df = with_global_row_number(
        typed_df.filter(row_id.isNull()), ["sheet_row"], "row_id"
    )
    updated_df = typed_df.filter(row_id.isNotNull()).union(
        added_df.withColumn("row_id", max_row_id + row_id)
    )
    missing_df = _rows_of_missing_sheets(
        ledger.side_table(_EXPORTED_ROWS_NAME).read(), typed_df
    )
    if missing == MissingSheetPolicy.KEEP:
        updated_df = union_tables(
            updated_df, ledger_df.join(missing_df, "row_id", "left_semi")
        )
    elif missing == MissingSheetPolicy.REFUSE and (row := missing_df.first()):
        raise InvalidInput(
            f"no row of {row.sheet} came back; say whether to keep or delete them"
        )
    extra_columns = [
        name
        for name in sheet_df.columns
        if name not in (*ledger_df.columns, "sheet_row")
    ]
    return ledger.publish(
        updated_df.select(*ledger_df.columns, *extra_columns),
        stage=Stage.REVIEW,
        by=_WORKSHEETS_NAME,
    )


@scratch_scope()
def run_edit_review(edits: DataFrame, location: str) -> Version:
    """Write a new version of the ledger with row-level edits applied.

    Edits that match no ledger row or conflict with another edit are quarantined as `edits`.

    Raises:
        VersionConflict: The intake stream has open days, so rows may have been renumbered since
            they were reviewed. Call `run_stale_edit_review` with the reviewed version instead.
    """
    ledger = Ledger(edits.sparkSession, location)
    ledger_df = ledger.rows()
    check_edits(edits, ledger_df)
    if (
        stream_version := ledger.latest(Stage.STREAM_INTAKE)
    ) and stream_version.number > ledger.head.base:
        raise VersionConflict(
            "row ids may have moved; name the version that the edits are for"
        )

    ledger.quarantine("edits", get_rejected_edits(ledger_df, edits))
    return ledger.publish(
        apply_edits(ledger_df, edits, EDITED), [EDITED], stage=Stage.REVIEW
    )


@scratch_scope()
def run_stale_edit_review(edits: DataFrame, seen: int, location: str) -> Version:
    """Like `run_edit_review`, but for edits made against ledger version `seen`.

    Edits never overwrite newer findings or update a row that now belongs to a different person.
    Any edit that is not fully applied is quarantined as `edits`.

    Raises:
        NoSuchVersion: Version `seen` is not stored.
    """
    ledger = Ledger(edits.sparkSession, location)
    base_df = fill_null_strings(ledger.read(seen))
    current_df = ledger.rows()
    for df in (base_df, current_df):
        check_edits(edits, df)
        require_columns(df, PERSON_KEY, "the ledger")

    joined_df = materialize(join_stale_edits(current_df, base_df, edits))
    rejected_df = materialize(get_rejected_edits(base_df, edits))
    accepted_df = drop_existing_keys(
        edits.dropDuplicates(["edit_id"]), rejected_df, ["edit_id"]
    )
    outcome = coalesce(OUTCOME, lit("row_gone"))
    reason = when(outcome == "conflict", "overtaken").otherwise(outcome).alias("reason")
    outcomes_df = accepted_df.join(
        joined_df.select("row_id", OUTCOME), "row_id", "left"
    )
    unapplied_df = outcomes_df.filter(outcome != "applied").select(
        *edits.columns, reason
    )
    ledger.quarantine("edits", rejected_df.union(unapplied_df))
    return ledger.publish(
        apply_findings(joined_df), [OUTCOME, CONFLICTS], stage=Stage.REVIEW
    )


@scratch_scope()
def run_sheet_merge(
    saves: DataFrame, location: str, dates: DateOrder = DateOrder.MDY
) -> Version:
    """Merge any returned worksheets into the ledger, reverting spreadsheet auto-formatting.

    Unlike `run_sheet_review`, unreliable data does not fail the job: it is skipped and
    quarantined as `sheets`. See `rollbook.operators.saved_sheets` for the rules.
    """
    ledger = Ledger(saves.sparkSession, location)
    require_columns(saves, [*saved_sheets.SAVE_COLUMNS, "csv_text"], "the saved sheets")
    require_columns(ledger.read(), ["row_id", *PERSON_KEY], "the ledger")
    records_df = materialize(parse_texts(saves.withColumn("file_id", col("save_id"))))
    merged_df, rejected_df = saved_sheets.merge(records_df, ledger.rows(), dates)
    ledger.quarantine("sheets", rejected_df)
    return ledger.publish(
        merged_df, [OUTCOME, saved_sheets.CHANGED], stage=Stage.REVIEW
    )


@scratch_scope()
def run_lookup_review(lookups: DataFrame, location: str, run_date: date) -> Version:
    """Write a new version of the ledger with each new row's latest lookup applied."""
    ledger = Ledger(lookups.sparkSession, location)
    check_lookups(lookups, ledger.read())
    transform = partial(apply_lookups, lookups=lookups)
    return ledger.revise_new(transform, stage=Stage.REVIEW, run_date=run_date)


def export_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger to worksheets and read the rows back in file order."""
    output_dir = create_scratch_folder(spark, "export")
    run_export(spark, create_scratch_ledger(spark, data_dir), output_dir)
    columns = (
        *IDENTITY_KEY,
        "department",
        *INTAKE_COLUMNS,
        *LOOKUP_COLUMNS,
        *ASSESS_COLUMNS,
    )
    exported_df = WorksheetExport(spark, output_dir).read_in_order()
    return exported_df.select("row_id", "sheet_position", "number", *columns)


def apply_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `review_edits` and return the lookup columns, flagging rows with an accepted edit."""
    location = create_scratch_ledger(spark, data_dir)
    run_edit_review(read_table(spark, data_dir, "review_edits"), location)
    updated_df = Ledger(spark, location).read(annotated=True)
    edited = col(EDITED).alias("edited")
    return updated_df.select(
        "row_id", "number", "email", "batch_id", *LOOKUP_COLUMNS, edited
    )


def merge_stale_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge `review_edits` made against `ledger` into `reviewed` and return the lookup columns."""
    ledger = Ledger(spark, create_scratch_ledger(spark, data_dir))
    base_version = ledger.adopt(
        table_path(data_dir, "reviewed"), stage=Stage.REVIEW
    ).parent
    run_stale_edit_review(
        read_table(spark, data_dir, "review_edits"), base_version, ledger.location
    )
    merged_df = Ledger(spark, ledger.location).read(annotated=True)
    status_columns = col(OUTCOME).alias("outcome"), col(CONFLICTS).alias("conflicts")
    return merged_df.select(
        "row_id", "number", "email", *LOOKUP_COLUMNS, *status_columns
    )


def merge_saved_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge `review_sheets` into the ledger and return each row with its merge outcome."""
    location = create_scratch_ledger(spark, data_dir)
    run_sheet_merge(read_table(spark, data_dir, "review_sheets"), location)
    merged_df = Ledger(spark, location).read(annotated=True)
    return merged_df.withColumnsRenamed(
        {OUTCOME: "outcome", saved_sheets.CHANGED: "changed_columns"}
    )


def quarantined_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `review_edits` that a merge into `ledger` rejects, for reviewer follow-up."""
    rejected_df = get_rejected_edits(
        *read_tables(spark, data_dir, "ledger", "review_edits")
    )
    return rejected_df.select("edit_id", "row_id", "reviewer", "edited_at", "reason")


def _check_export_is_current(ledger: Ledger) -> None:
    # Skip versions written from worksheets, since one export can be re-imported several times.
    latest_version = next(
        (v for v in ledger.lineage() if v.notes.get("by") != _WORKSHEETS_NAME),
        ledger.head,
    )
    if latest_version.notes.get("stage") != Stage.EXPORT:
        raise VersionConflict(
            f"version {latest_version.number} of the ledger has not been exported"
        )


def _rows_of_missing_sheets(
    exported_df: DataFrame, returned_df: DataFrame
) -> DataFrame:
    returned_sheets_df = (
        exported_df.join(returned_df, "row_id", "left_semi").select("sheet").distinct()
    )
    # A sheet has at most MAX_SHEET_RECORDS rows, so this join has no hot keys.
    return exported_df.join(returned_sheets_df, "sheet", "left_anti")


def _check_saved_sheet(sheet_df: DataFrame, ledger: DataFrame) -> None:
    require_columns(sheet_df, ledger.columns, "the worksheets")
    if (
        failure := find_cast_failures(sheet_df, ledger, "sheet_row")
        .orderBy("sheet_row")
        .first()
    ):
        raise InvalidInput(
            f"record {failure.sheet_row}: {failure.column_name} cannot be {failure.text!r}"
        )
    id_counts_df = (
        cast_to_ledger_types(sheet_df, ledger)
        .filter(col("row_id").isNotNull())
        .groupBy("row_id")
        .count()
    )
    if duplicate := id_counts_df.filter(col("count") > 1).first():
        raise InvalidInput(
            f"row_id {duplicate.row_id} occurs more than once; clear it on copies"
        )
