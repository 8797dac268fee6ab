"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from rollbook import schema
from rollbook.sources.ledger import Ledger, Stage
from rollbook.storage.filesystem import Folder

RUN_DATE = date(2025, 12, 2)

_LEDGER_SCHEMA = StructType([*schema.LEDGER_SCHEMA, *schema.SIGNUPS_SCHEMA[-2:]])
_SHEET_FIELDS = [
    (name, pa.string()) for name in schema.LEDGER_COLUMNS if name != "row_id"
]
SCHEMAS = {
    "signups": to_arrow_schema(schema.SIGNUPS_SCHEMA),
    "ledger": to_arrow_schema(_LEDGER_SCHEMA),
    "reviewed": to_arrow_schema(_LEDGER_SCHEMA),
    "review_edits": to_arrow_schema(schema.REVIEW_EDITS_SCHEMA),
    "lookups": to_arrow_schema(schema.LOOKUPS_SCHEMA),
    "feed_files": pa.schema(
        {"file_id": "int64", "file_path": "string", "csv_text": "string"}
    ),
    "feed_arrivals": pa.schema({"file_id": "int64", "arrived_at": pa.timestamp("us")}),
    "review_sheets": pa.schema(
        dict.fromkeys(["save_id", "first_row_id", "last_row_id"], "int64")
        | dict.fromkeys(["sheet_name", "csv_text"], "string")
    ),
    "ledger_sheet": pa.schema([("sheet_row", pa.int64()), *_SHEET_FIELDS]),
    "message_templates": pa.schema({"code": "string", "wording": "string"}),
}


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted fields are null."""
    return pa.Table.from_pylist(list(rows), SCHEMAS[table_name])


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    spark_schema = from_arrow_schema(SCHEMAS[table_name], prefer_timestamp_ntz=True)
    return spark.createDataFrame(make_arrow_table(table_name, rows), spark_schema)


def make_person(
    first_name: str, last_name: str, email: str, label: str = "Student", **cells
) -> dict:
    """Build a synthetic patron record."""
    return {
        "first_name": first_name,
        "last_name": last_name,
        "email": email,
        "label": label,
        **cells,
    }


def make_signup(signup_id: int, person: Mapping, day: int = 2, **cells) -> dict:
    """Build a sign-up record with feed file metadata for the given day in December 2025."""
    metadata = {
        "file_name": f"feed_202512{day:02}.csv",
        "received_at": datetime(2025, 12, day, 8),
    }
    return {"signup_id": signup_id, **metadata, **person, **cells}


def record(row_id: int, person: Mapping, **cells) -> dict:
    """Build a ledger row."""
    return {
        "row_id": row_id,
        "email_local": person["email"].rpartition("@")[0],
        **person,
        **cells,
    }


def create_ledger(spark: SparkSession, base_dir: Path, rows: Iterable[Mapping]) -> str:
    """Create a ledger containing `rows` and return its location."""
    ledger = Ledger(spark, str(base_dir / "ledger"))
    ledger.publish(make_df(spark, "ledger", rows), stage=Stage.IMPORT)
    return ledger.location


def load(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(table: DataFrame) -> list[dict]:
    return table.toArrow().to_pylist()


def column(table: DataFrame, column_name: str, by: str = "row_id") -> dict:
    """Collect a column into a dict keyed by the `by` column, which must be unique."""
    pairs = table.select(by, column_name).collect()
    assert len(dict(pairs)) == len(pairs), f"{by} is not unique"
    return dict(pairs)


def assert_rows(table: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that `table` has exactly the expected rows, in any order, comparing only its columns."""
    columns = table.columns
    actual_counts, expected_counts = (
        Counter(tuple(_normalize_value(row[name]) for name in columns) for row in rows)
        for rows in (collect_rows(table), expected)
    )
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"{columns}\nunexpected {unexpected}\nmissing {missing}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(conn.sql(sql))


def assert_matches_sql(table: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    actual_types = to_arrow_schema(table.schema).types
    assert table.columns == expected.column_names
    assert [dtype.id for dtype in actual_types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows(table, expected.to_pylist())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Measure the task count (`tasks`) and shuffle write bytes (`shuffled`) within the block."""
    sc = spark.sparkContext._jsc.sc()

    def snapshot_metrics() -> Counter:
        sc.listenerBus().waitUntilEmpty()
        # Totals are flushed only periodically while a job runs, but always when it ends.
        summary = sc.statusStore().executorSummary(sc.env().executorId())
        return Counter(tasks=summary.totalTasks(), shuffled=summary.totalShuffleWrite())

    metrics, baseline = Counter(), snapshot_metrics()
    yield metrics
    metrics.update(snapshot_metrics() - baseline)


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Collect the input row count of each stage in the block that reads rows from files."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = sc.dagScheduler().numTotalJobs()
    row_counts = []
    yield row_counts
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, sc.dagScheduler().numTotalJobs())
    )
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        # In a long session, Spark quickly evicts skipped stages from the status store.
        with suppress(Py4JJavaError):
            if row_count := sc.statusStore().lastStageAttempt(stage_id).inputRecords():
                row_counts.append(row_count)


@contextmanager
def sorts_spilling(spark: SparkSession, beyond_rows: int) -> Iterator[list[int]]:
    """Force sorts in the block to spill past `beyond_rows` and collect spilled bytes per stage."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    job_group = uuid4().hex
    spilled_bytes = []
    sc.env().conf().set(threshold_key, str(beyond_rows))
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield spilled_bytes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc.env().conf().remove(threshold_key)
    sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        spilled_bytes.append(
            sc.statusStore().lastStageAttempt(stage_id).diskBytesSpilled()
        )


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping(
    table: str, commits: int = 0, *, just_after: bool = False
) -> Iterator[None]:
    """Allow `commits` commits to the path ending in `table`, then fail the job on the next one."""
    original_create_text = Folder.create_text
    commit_counter = count()

    def create_or_fail(folder: Folder, name: str, text: str) -> None:
        should_fail = folder.path.endswith(table) and next(commit_counter) >= commits
        if just_after or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise SimulatedJobFailure

    with patch.object(Folder, "create_text", create_or_fail):
        yield


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return f"{value:.12g}" if isinstance(value, float) else value
