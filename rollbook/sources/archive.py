"""Extract files from an archive table with `file_id` and `csv_text` columns."""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    row_number,
)

from rollbook.sources.csv_files import FileList, scan_binary_files, small_file_packing
from rollbook.storage.filesystem import Folder
from rollbook.storage.scratch import materialize, create_scratch_folder

# Spark part file names contain the task's partition ID, followed by a per-task file counter.
_PART_FILE_PATTERN = r"/part-([0-9]+)-[^/]*c([0-9]+)\.txt\z"
_FILES_PER_TASK = 10_000
_LOCAL_SCHEME = "file:"


def extract_archive(archive: DataFrame, folder: str | None = None) -> FileList:
    """Write the archived files in parallel to `folder`, which defaults to a new scratch folder.

    The returned list keeps the archive's other columns. File names are generated, so no path from
    the table is trusted. A trailing newline is appended to each file.
    """
    spark = archive.sparkSession
    folder = Folder(spark, folder or create_scratch_folder(spark, "files")).path
    num_tasks = (
        spark.sparkContext.defaultParallelism + archive.count() // _FILES_PER_TASK
    )
    with_task_id = archive.withColumn("_task", pmod(F.hash("file_id"), lit(num_tasks)))
    partitioned = with_task_id.repartitionById(num_tasks, "_task").sortWithinPartitions(
        "file_id"
    )
    write = (
        _write_to_local_fs
        if folder.startswith(_LOCAL_SCHEME)
        else _write_through_hadoop
    )
    with small_file_packing(spark):
        return FileList(materialize(write(partitioned, folder).drop("_task")), [folder])


def _write_to_local_fs(dealt: DataFrame, folder: str) -> DataFrame:
    """Write files directly to a mounted folder.

    This bypasses Hadoop, which may spawn two processes per file to set permissions. A retried task
    writes the same file names, and each file is written atomically.
    """
    location = concat(
        lit(f"{folder}/{uuid4().hex[:12]}-"), monotonically_increasing_id(), lit(".csv")
    )
    content = concat_ws("", "csv_text", lit("\n")).cast("binary")
    files = dealt.withColumns({"location": location, "csv_text": content})
    return files.mapInArrow(
        partial(_write_files, folder), files.drop("csv_text").schema
    )


def _write_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    temp_path = Path(folder.removeprefix(_LOCAL_SCHEME), f".{uuid4().hex}.draft")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    for batch in batches:
        for location, content in zip(batch["location"].to_pylist(), batch["csv_text"]):
            temp_path.write_bytes(content.as_py())
            temp_path.replace(location.removeprefix(_LOCAL_SCHEME))
        yield batch.drop_columns("csv_text")


def _write_through_hadoop(dealt: DataFrame, folder: str) -> DataFrame:
    spark = dealt.sparkSession
    existing_files = scan_binary_files(spark, [folder]).select("path")
    contents = dealt.select("csv_text")
    contents.write.mode("append").option("maxRecordsPerFile", 1).text(
        folder, lineSep="\n"
    )
    new_files = scan_binary_files(spark, [folder]).join(
        existing_files, "path", "left_anti"
    )
    part_ids = (
        regexp_extract("path", _PART_FILE_PATTERN, group).cast("int")
        for group in (1, 2)
    )
    locations = new_files.select("path", *part_ids).toDF("location", "_task", "_turn")

    file_index = row_number().over(Window.partitionBy("_task").orderBy("file_id")) - 1
    file_metadata = dealt.drop("csv_text").withColumn("_turn", file_index)
    return file_metadata.join(locations, ["_task", "_turn"]).drop("_turn")
