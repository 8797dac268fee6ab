"""Tests that large files are read in blocks with minimal shuffling. File contents are synthetic."""

import random

import pytest

from rollbook.sources.csv_files import list_files, read_files
from tests.brute_force import parse_csv_records
from tests.support import column, settings, work_done


@pytest.mark.parametrize("lines_per_batch", [7, 10_000])
def test_large_file_read_avoids_full_shuffle(
    spark, tmp_path, as_if_large, lines_per_batch
):
    rng = random.Random(0)
    path = tmp_path / "sheet.csv"
    notes = rng.choices(["plain", '"two,\n""lines"""'], [49, 1], k=4_000)
    text = "id,notes\n" + "".join(
        f"{rng.randbytes(40).hex()},{note}\n" for note in notes
    )
    path.write_text(text)
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(lines_per_batch),
    }
    with settings(spark, spark_conf), work_done(spark) as metrics:
        records_df = read_files(list_files(spark, [str(path)]), whole_file_bytes=1_000)
        actual = column(records_df, "fields", by="record_no")
    assert actual == dict(enumerate(parse_csv_records(text)))
    assert 0 < metrics["shuffled"] < len(text) / 5
