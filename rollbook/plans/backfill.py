"""Backfill the ledger by running one full cycle for each day on which sign-ups were received.

Days must run sequentially, since a later day can re-admit a deleted or relabelled record. However,
most records are closed: finalized, numbered and without a follow-up, so no cycle changes them. Each
day writes its newly closed records to a separate folder shared by all later versions, and only open
records are rewritten the next day. Sign-ups and lookups are partitioned by day once, up front.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, to_date

from rollbook.errors import InvalidInput
from rollbook.functions.cells import iso_date
from rollbook.operators.history import key_date_ranges, shared_keys
from rollbook.operators.intake import (
    intake,
    tag_signups,
    untagged_signups,
    with_mailbox,
)
from rollbook.operators.review import (
    apply_findings,
    get_latest_lookups,
    has_lookup_changes,
    join_new_rows_to_findings,
)
from rollbook.operators.rows import checksum, union_tables, widen_schema
from rollbook.operators.rules import assess, is_new, is_settled
from rollbook.plans.cycle import OUTCOME_COLUMNS
from rollbook.plans.requirements import (
    check_cycle,
    check_policy_for_days,
    check_signups,
)
from rollbook.policy import CURRENT, Policy
from rollbook.schema import (
    DELIVERY_COLUMNS,
    MAILBOX_KEY,
    NAME,
    PERSON_KEY,
    require_columns,
)
from rollbook.sources.ledger import Ledger, Stage, create_scratch_ledger
from rollbook.sources.tables import read_tables
from rollbook.sources.versioned import DEFAULT_PART, Version
from rollbook.storage.scratch import materialize, scratch_scope

_DAY = "_day"


@scratch_scope()
def run_backfill(
    signups: DataFrame, lookups: DataFrame, location: str, policy: Policy = CURRENT
) -> list[Version]:
    """Write one ledger version per `received_at` date, using that date as the run date.

    Days that are already committed are skipped, so an interrupted backfill is safe to rerun.
    Sign-ups from untagged files are quarantined as `signups`.

    Raises:
        InvalidInput: The sign-ups for a completed day have changed. Later days depend on that
            day's output, so ingest late-arriving sign-ups with `run_cycle` instead.
    """
    ledger = Ledger(signups.sparkSession, location)
    check_policy_for_days(policy)
    check_signups(signups, policy)
    check_cycle(lookups, ledger.read(), policy)
    require_columns(signups, ["received_at"], "sign-ups")

    tagged_df = tag_signups(signups, policy)
    received_date = to_date("received_at")
    # Safe to collect: one row per calendar day.
    checksums = dict(signups.groupBy(received_date).agg(checksum()).collect())
    if not (pending_days := _pending_days(checksums, ledger)):
        return []

    ledger.quarantine(
        "signups", untagged_signups(tagged_df), f"backfill from {min(checksums)}"
    )
    pending_df = tagged_df.filter(received_date.isin(pending_days)).withColumn(
        _DAY, received_date
    )
    backlog_df = materialize(pending_df, split_by=_DAY)
    findings_df = _findings_by_day(backlog_df, lookups, ledger.read(), pending_days[0])
    run_day = _BackfillState(ledger, backlog_df, policy).run
    return [
        run_day(
            day,
            _filter_by_day(day, backlog_df),
            _filter_by_day(day, findings_df),
            checksums[day],
        )
        for day in pending_days
    ]


def backfill_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill `signups` one delivery day at a time and return the resulting ledger."""
    location = create_scratch_ledger(spark, data_dir)
    run_backfill(*read_tables(spark, data_dir, "signups", "lookups"), location)
    return Ledger(spark, location).rows().select(*OUTCOME_COLUMNS)


def _pending_days(checksums: dict[date, str], ledger: Ledger) -> list[date]:
    backfill_notes = (
        v.notes for v in ledger.lineage() if v.notes.get("stage") == Stage.BACKFILL
    )
    committed = {
        date.fromisoformat(notes["run_date"]): notes.get("delivery")
        for notes in backfill_notes
    }
    if changed_days := sorted(
        str(day)
        for day in committed
        if checksums.get(day, committed[day]) != committed[day]
    ):
        raise InvalidInput(
            f"these days were finished with other sign-ups: {', '.join(changed_days)}"
        )
    return sorted(checksums.keys() - committed.keys())


class _BackfillState:
    """State carried between consecutive days of a backfill.

    Records that are already closed at the start are staged once. Each day reads only a summary of
    the closed records: the keys that may match that day's input, and the maximum `row_id` and
    `number`. A closed record is therefore shuffled once, regardless of how many days follow.
    """

    def __init__(self, ledger: Ledger, backlog_df: DataFrame, policy: Policy):
        self.ledger, self.policy = ledger, policy
        ledger_df = widen_schema(
            ledger.rows(), backlog_df.drop(_DAY, *DELIVERY_COLUMNS)
        )
        self.set_aside = ledger.stage(ledger_df.filter(~_is_open()))
        self.closed_since: list[str] = []
        self.open_rows = ledger_df.filter(_is_open())
        self.key_sets = [policy.identity, NAME, MAILBOX_KEY]
        self.spans = key_date_ranges(
            ledger_df, with_mailbox(backlog_df), self.key_sets, _DAY
        )
        self.just_closed = [self.set_aside]
        self.stand_ins: list[DataFrame] = []

    def run(
        self, day: date, tagged_df: DataFrame, findings_df: DataFrame, delivery: str
    ) -> Version:
        """Run intake, review and assessment for `day` in a single commit."""
        return self._cycle(day, tagged_df, findings_df, delivery, self._stand_in(day))

    def _stand_in(self, day: date) -> DataFrame:
        is_unexpired = col("last_day") >= lit(day)
        if self.just_closed:
            closed_df = self.ledger.read_staged(self.just_closed, self.open_rows.schema)
            max_ids_df = closed_df.select(
                *(F.max(name).alias(name) for name in ("row_id", "number"))
            )
            keys_df = shared_keys(
                closed_df, self.spans.filter(is_unexpired), self.key_sets
            )
            self.stand_ins.append(
                materialize(keys_df.unionByName(max_ids_df, allowMissingColumns=True))
            )
        is_relevant = isnull("last_day") | (
            is_unexpired & (col("first_day") <= lit(day))
        )
        return (
            reduce(DataFrame.union, self.stand_ins)
            .filter(is_relevant)
            .drop("first_day", "last_day")
        )

    @scratch_scope()
    def _cycle(
        self,
        day: date,
        tagged_df: DataFrame,
        findings_df: DataFrame,
        delivery: str,
        closed_summary_df: DataFrame,
    ) -> Version:
        ledger, open_df = self.ledger, self.open_rows
        history_df = open_df.unionByName(closed_summary_df, allowMissingColumns=True)
        pending_df = open_df.filter(is_new())
        admitted_df = intake(tagged_df, history_df, day, self.policy)
        # Detecting hot keys on the admitted records would run the intake joins twice.
        person_keys_df = union_tables(
            pending_df.select(*PERSON_KEY), tagged_df.select(*PERSON_KEY)
        )
        joined_df = materialize(
            join_new_rows_to_findings(
                union_tables(pending_df, admitted_df), findings_df, like=person_keys_df
            )
        )
        updated_df = union_tables(
            open_df.filter(is_settled()), apply_findings(joined_df)
        )
        if has_lookup_changes(joined_df):
            updated_df = assess(updated_df, day, self.policy, rest=closed_summary_df)

        staged = ledger.stage_split(updated_df, _is_open(), "_open")
        open_folders, closed_folders = (
            [staged[v]] if v in staged else [] for v in ("true", "false")
        )
        self.closed_since += closed_folders
        self.just_closed = closed_folders
        self.open_rows = ledger.read_staged(open_folders, updated_df.schema)
        parts = {DEFAULT_PART: [self.set_aside, *self.closed_since, *open_folders]}
        notes = {"stage": Stage.BACKFILL, "run_date": day, "delivery": delivery}
        return ledger.commit_whole(parts, updated_df.schema, **notes)


def _is_open() -> Column:
    return is_new() | isnull("number") | iso_date("followup_due").isNotNull()


def _findings_by_day(
    backlog_df: DataFrame, lookups: DataFrame, ledger: DataFrame, first_day: date
) -> DataFrame:
    """Partition the latest lookups by sign-up day to avoid shuffling all lookups every day.

    Existing records that are still new are reviewed on the first day. If they remain new, that
    review changed nothing, and repeating it with the same lookups would also be a no-op.
    """
    pending_df = ledger.filter(is_new()).select(*PERSON_KEY, lit(first_day).alias(_DAY))
    person_keys_df = union_tables(
        backlog_df.select(*PERSON_KEY, _DAY), pending_df
    ).distinct()
    return materialize(
        person_keys_df.join(get_latest_lookups(lookups), list(PERSON_KEY)),
        split_by=_DAY,
    )


def _filter_by_day(day: date, rows: DataFrame) -> DataFrame:
    return rows.filter(col(_DAY) == lit(day)).drop(_DAY)
