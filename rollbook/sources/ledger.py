"""Ledger storage: a versioned table, with side tables for data such as quarantined rows."""

import logging
from collections.abc import Callable
from enum import StrEnum
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from rollbook.operators.rows import fill_null_strings, union_tables, widen_schema
from rollbook.sources.tables import table_path
from rollbook.sources.versioned import DEFAULT_PART, Version, VersionedTable
from rollbook.storage.scratch import create_scratch_folder

log = logging.getLogger(__name__)

# Label of the part written by an assessment.
_SETTLED = "settled"


class Stage(StrEnum):
    """Job types that write ledger versions, recorded as `stage` in each version's notes."""

    IMPORT = "import"
    INTAKE = "intake"
    STREAM_INTAKE = "stream_intake"
    EXPORT = "export"
    REVIEW = "review"
    ASSESS = "assess"
    BACKFILL = "backfill"
    FOLLOWUPS = "followups"
    MERGE = "merge"
    COMPACT = "compact"
    RESTORE = "restore"


class Ledger(VersionedTable):
    """A versioned table of all admitted sign-ups."""

    def rows(self) -> DataFrame:
        """Read the current rows with null strings replaced by '', as the operators expect."""
        return fill_null_strings(self.read())

    def append(self, df: DataFrame, **notes: object) -> Version:
        """Commit a full snapshot with `df` appended, adding any new columns to the schema.

        The new version stores null strings as ''. The previous version's files are reused if
        they need no changes; otherwise the whole table is rewritten.
        """
        existing = self.rows()
        combined = union_tables(existing, df)
        stored_schema = StructType.fromJson(self.head.schema)
        has_nullable_strings = any(
            field.nullable and field.dataType == StringType() for field in stored_schema
        )
        if (
            has_nullable_strings
            or self.head.patches
            or combined.dtypes != existing.dtypes
        ):
            return self.publish(combined, **notes)
        settled, unsettled = self._settled_and_other_folders()
        parts = {
            _SETTLED: settled,
            DEFAULT_PART: [*unsettled, self.stage(widen_schema(df, existing))],
        }
        return self.commit_whole(parts, combined.schema, **notes)

    def publish_settled(self, df: DataFrame, **notes: object) -> Version:
        """Like `publish`, for data with no new rows. Later intakes and reviews reuse its files."""
        filled = fill_null_strings(df)
        return self.commit_whole(
            {_SETTLED: [self.stage(filled)]}, filled.schema, **notes
        )

    def revise_new(
        self, transform: Callable[[DataFrame], DataFrame], **notes: object
    ) -> Version:
        """Apply and commit `transform`, which must not change settled rows or the columns.

        Rows published as settled are neither read nor copied, unless the head has patches or
        annotations.
        """
        if self.head.patches or self.head.annotations:
            return self.publish(transform(self.read()), **notes)
        settled, unsettled = self._settled_and_other_folders()
        updated = transform(self.read_parts({DEFAULT_PART: unsettled}))
        parts = {_SETTLED: settled, DEFAULT_PART: [self.stage(updated)]}
        return self.commit_whole(parts, updated.schema, **notes)

    def latest(self, *stages: Stage) -> Version | None:
        """Return the latest version in the head's lineage written by any of `stages`."""
        return next((v for v in self.lineage() if v.notes.get("stage") in stages), None)

    def side_table(self, name: str) -> VersionedTable:
        """Open an auxiliary table stored under the ledger's location."""
        return VersionedTable(self.spark, f"{self.location}/{name}")

    def quarantine(
        self, kind: str, rejected: DataFrame, label: str | None = None
    ) -> None:
        """Quarantine rejected rows, with a `reason` column, before the next version is written.

        This is idempotent: a retried job replaces the rows quarantined by its previous attempt.
        """
        table = self.side_table(f"quarantine/{kind}")
        stored = table.log(label or self.next_label, rejected)
        if log.isEnabledFor(logging.INFO) and (count := stored.count()):
            log.info("Set %d rows aside in %s", count, table.location)

    def quarantined(self, kind: str) -> DataFrame:
        """Read all quarantined rows of the given kind."""
        return self.side_table(f"quarantine/{kind}").read()

    @property
    def next_label(self) -> str:
        """The label for side-table rows that belong to the next version."""
        return f"version {self.head.number + 1}"

    def _settled_and_other_folders(self) -> tuple[list[str], list[str]]:
        parts = dict(self.head.parts)
        return list(parts.pop(_SETTLED, [])), list(chain(*parts.values()))


def create_scratch_ledger(
    spark: SparkSession, data_dir: str, table: str = "ledger"
) -> str:
    """Create a scratch ledger from an input table and return its path. The input is unchanged."""
    ledger = Ledger(spark, create_scratch_folder(spark, "ledger"))
    ledger.adopt(table_path(data_dir, table), stage=Stage.IMPORT)
    return ledger.location
