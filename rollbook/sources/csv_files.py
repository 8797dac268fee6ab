"""Parse CSV files into arrays of fields, with a separate header for each file.

The readers return one row per record, with the file's metadata columns and:

    header      the file's header fields, or null if the file has no records
    record_no   0 for the header; data records start at 1
    fields      the record's fields, as a variable-length array

An empty file produces only row 0, so every file appears in the output. File size affects only how
many tasks read a file, never the parsed records.
"""

import posixpath
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    sort_array,
    struct,
    timestamp_millis,
    when,
)

from rollbook.errors import InvalidInput
from rollbook.functions import csv
from rollbook.operators.skew import get_shuffle_partitions
from rollbook.session import preferring
from rollbook.storage.filesystem import Folder, escape_glob
from rollbook.storage.scratch import materialize

# Files up to this size are parsed by a single task. Larger files are split across tasks.
WHOLE_FILE_BYTES = 32 * 1024 * 1024
# Matches the column limit of a worksheet.
MAX_COLUMNS = 16_384

_RECORDS_PER_BATCH = 4_096
# Whether a span of text ends inside quotes, for each initial state: outside or inside quotes.
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")
_BLOCK_KEY = ["_file", "block"]
# Running counts within a block: record starts for each initial quote state, and non-empty lines.
_COUNT_COLUMNS = ("if_outside", "if_inside", "filled")


@dataclass(frozen=True)
class FileList:
    """An ordered list of files to read.

    Attributes:
        files: One row per file: `file_id` is the sort key, `file_path` is the path as supplied,
            and `location` is the fully qualified path.
        roots: Files or folders that together cover every location.
        since_millis: Modification time of the oldest file to read, if the roots also contain
            older files.
    """

    files: DataFrame
    roots: Sequence[str]
    since_millis: int | None = None


def list_files(spark: SparkSession, paths: Sequence[str]) -> FileList:
    """Validate `paths` and return them as a `FileList`, preserving their order.

    Raises:
        InvalidInput: `paths` is empty, or a path is not a file that Spark can find.
    """
    if not paths:
        raise InvalidInput("no files were given")
    path_parts = [posixpath.split(path) for path in paths]
    folders = {folder: Folder(spark, folder or ".") for folder in dict(path_parts)}
    for path, (_, name) in zip(paths, path_parts):
        if name.startswith(("_", ".")):
            raise InvalidInput(
                f"rename {path}: Spark skips names that start with '_' or '.'"
            )
    locations = [
        posixpath.join(folders[folder].path, name) for folder, name in path_parts
    ]
    columns = {
        "file_id": range(1, len(paths) + 1),
        "file_path": paths,
        "location": locations,
    }
    file_list = FileList(
        spark.createDataFrame(pa.table(columns)), list(dict.fromkeys(locations))
    )
    try:
        listing = scan_binary_files(spark, file_list.roots).select(
            col("path").alias("location")
        )
    except AnalysisException as error:
        raise InvalidInput(error.getMessage()) from error
    # Spark's listing omits only folders and zero-byte files.
    for file in file_list.files.join(
        listing, "location", "left_anti"
    ).toLocalIterator():
        folder, name = posixpath.split(file.file_path)
        if not folders[folder].has_file(name):
            raise InvalidInput(f"{file.file_path} is not a file")
    return file_list


def scan_binary_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Scan files or folders, returning `path`, `modificationTime`, `length` and `content`."""
    return spark.read.format("binaryFile").load([escape_glob(root) for root in roots])


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to list and read many small files per task.

    By default Spark starts a task for every 32 files that it reads, and for every path it lists.
    """
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
    }
    return preferring(spark, settings)


def parse_texts(files: DataFrame) -> DataFrame:
    """Parse records from rows that have a `file_id` and the full file contents in `csv_text`.

    The task that holds a file only splits it into records. These are then repartitioned in batches,
    so that parsing the fields of one large file does not bottleneck on a single task.
    """
    batch = floor(col("record_no") / _RECORDS_PER_BATCH)
    return _with_fields(_split_raw_records(files).repartition("file_id", batch))


def read_files(
    file_list: FileList, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read records from UTF-8 files of any size. Records from small files are not shuffled."""
    spark = file_list.files.sparkSession
    files = file_list.files
    # Filters on `_metadata` are evaluated against the listing, so pruned files are never opened.
    listing = scan_binary_files(spark, file_list.roots)
    if file_list.since_millis:
        since = timestamp_millis(lit(file_list.since_millis))
        listing = listing.filter(col("_metadata.file_modification_time") >= since)
    location = col("path").alias("location")
    is_small = col("_metadata.file_size") <= whole_file_bytes

    large_listing = listing.filter(~is_small).select(
        location, col("_metadata.file_path").alias("_file")
    )
    large_files = files.join(large_listing, "location")
    # Collect one path per large file, because Spark's reader needs them as a list.
    large_paths = sorted({path for (path,) in large_files.select("location").collect()})

    contents = listing.filter(is_small).select(
        location, col("content").cast("string").alias("csv_text")
    )
    # Use a left join because Spark's listing omits zero-byte files.
    small_files = files.filter(~col("location").isin(large_paths)).join(
        contents, "location", "left"
    )
    records = _with_fields(_split_raw_records(small_files))
    if large_paths:
        records = records.unionByName(_parse_in_blocks(large_files, large_paths))
    return records.drop("location")


def field(name: str) -> Column:
    """Return the record's field for header `name`, or '' if the header or field is missing."""
    position = array_position("header", name).cast("int")
    return coalesce(get("fields", position - 1), lit(""))


def get_header_names(records: DataFrame) -> list[str]:
    """Return the sorted, distinct header names across all files.

    Raises:
        InvalidInput: There are more than `MAX_COLUMNS` distinct names.
    """
    names = records.filter(col("record_no") == 0).select(explode("header")).distinct()
    name_rows = names.take(MAX_COLUMNS + 1)
    if len(name_rows) > MAX_COLUMNS:
        raise InvalidInput(f"the files have more than {MAX_COLUMNS} different columns")
    return sorted(name for (name,) in name_rows)


def _split_raw_records(files: DataFrame) -> DataFrame:
    text = col("csv_text")
    with_header = files.withColumn("header", csv.fields(csv.first_record(text)))
    exploded = posexplode_outer(csv.records(text)).alias("record_no", "record")
    return with_header.select("*", exploded).drop("csv_text")


def _with_fields(raw_records: DataFrame) -> DataFrame:
    parsed_columns = {
        "record_no": coalesce("record_no", lit(0)).cast("bigint"),
        "fields": csv.fields(col("record")),
    }
    return raw_records.withColumns(parsed_columns).drop("record")


def _parse_in_blocks(files: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Parse records from large files, which Spark reads as lines in independent blocks.

    A newline ends a record only outside quotes, and a block's initial quote state is unknown when
    it is read. Each block therefore counts its records for both states, and a pass over the block
    totals resolves its actual state and record offset. Only multiline records are shuffled.
    """
    lines = _with_tail_counts(
        materialize(_read_lines_with_counts(files.sparkSession, paths))
    )
    opens_inside = col("opens_inside")
    tail_inside = col("tail_inside")
    starts_inside = when(col("is_tail"), tail_inside).otherwise(
        _ends_inside_quotes("before", opens_inside)
    )
    ends_inside = when(col("is_last"), tail_inside).otherwise(
        _ends_inside_quotes("after", opens_inside)
    )
    record_lines = (
        _join_blocks(lines, _block_offsets(lines))
        .filter(starts_inside | ~col("empty"))
        .withColumn("record_no", col("records_before") + _count_record_starts() - 1)
    )
    is_single_line = ~starts_inside & ~ends_inside
    sorted_lines = sort_array(collect_list(struct("block", "line", "record")))
    multiline = (
        record_lines.filter(~is_single_line)
        .groupBy("_file", "record_no")
        .agg(array_join(sorted_lines["record"], "\n").alias("record"))
    )
    raw_records = (
        record_lines.filter(is_single_line).select(*multiline.columns).union(multiline)
    )
    fields = csv.fields(regexp_replace("record", r"\r\z", ""))
    records = raw_records.select("_file", "record_no", fields.alias("fields"))

    is_header = col("record_no") == 0
    header = records.filter(is_header).select("_file", col("fields").alias("header"))
    with_header = materialize(files.join(header, "_file", "left"))
    header_rows = with_header.withColumns(
        {"record_no": lit(0), "fields": col("header")}
    )
    # Safe to broadcast: one row per large file.
    data_rows = records.filter(~is_header).join(broadcast(with_header), "_file")
    return data_rows.unionByName(header_rows).drop("_file")


def _read_lines_with_counts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with their block's running counts and quote states.

    Adds `_COUNT_COLUMNS`, and the block's `_QUOTE_STATE_COLUMNS` before and after each line.
    """
    text = col("value")
    lines = spark.read.text([escape_glob(path) for path in paths], lineSep="\n").select(
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        text.alias("record"),
        text.isin("", "\r").alias("empty"),
        csv.closes_quotes(text).alias("closes"),
        csv.ends_inside_quotes(text, begins_inside=False).alias("from_outside"),
        csv.ends_inside_quotes(text, begins_inside=True).alias("from_inside"),
    )
    state_type = (
        f"struct<{', '.join(f'{name}: boolean' for name in _QUOTE_STATE_COLUMNS)}>"
    )
    new_fields = [
        f"before {state_type}",
        f"after {state_type}",
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
    ]
    num_tasks = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(lines)
    )
    return lines.coalesce(num_tasks).mapInArrow(
        _count_lines, ", ".join([lines.schema.toDDL(), *new_fields])
    )


def _count_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append per-block quote states and running counts to each line.

    A task reads each of its blocks in order, so this needs no shuffle or sort.
    """
    block = None
    for lines in _split_batches_by_block(batches):
        if block != (block := [lines[name][0].as_py() for name in _BLOCK_KEY]):
            state = np.array([[False], [True]])
            counts = np.zeros((len(_COUNT_COLUMNS), 1), np.int64)
        outside, inside, empty = (
            np.asarray(lines[name]) for name in (*_QUOTE_STATE_COLUMNS, "empty")
        )
        # As in `_with_quote_transitions`, a line preserves, flips or overwrites the quote state.
        flipped = np.logical_xor.accumulate(outside & ~inside)
        last_reset = np.maximum.accumulate(
            np.where(outside == inside, np.arange(len(lines)), -1)
        )
        after = (
            np.where(last_reset < 0, state, (outside != flipped)[last_reset]) != flipped
        )
        before, state = np.hstack([state, after[:, :-1]]), after[:, -1:]
        counts = counts[:, -1:] + np.vstack([~before & ~empty, ~empty]).cumsum(axis=1)
        transitions = (
            pa.StructArray.from_arrays(list(states), _QUOTE_STATE_COLUMNS)
            for states in (before, after)
        )
        names = [*lines.column_names, "before", "after", *_COUNT_COLUMNS]
        yield pa.record_batch([*lines.columns, *transitions, *counts], names)


def _split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        is_boundary = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _BLOCK_KEY)
        )
        for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(batch)]):
            yield batch[start:end]


def _with_tail_counts(lines: DataFrame) -> DataFrame:
    """Count each block's tail separately: the lines after the last one that can close a quote.

    A quote left open in the tail is treated as literal text unless a later block closes it.
    """
    last_closing_line = F.max(when(col("closes"), col("line")).otherwise(-1)).alias(
        "closing"
    )
    head_counts = (
        F.max(when(col("closes"), col(n)).otherwise(0)).alias(n) for n in _COUNT_COLUMNS
    )
    heads = lines.groupBy(*_BLOCK_KEY).agg(
        last_closing_line, struct(*head_counts).alias("head")
    )
    return _join_blocks(lines, heads).withColumns(
        {
            "is_tail": col("line") > col("closing"),
            "is_last": col("line") >= col("closing"),
            "if_outside": least("if_outside", "head.if_outside"),
            "if_inside": least("if_inside", "head.if_inside"),
            "in_tail": greatest(col("filled") - col("head.filled"), lit(0)),
        }
    )


def _join_blocks(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    # Safe to broadcast: one row per block, comparable in size to Spark's own scan plan.
    return lines.join(broadcast(materialize(blocks)), _BLOCK_KEY)


def _block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's record offset and whether the block and its tail start inside quotes."""
    totals = lines.groupBy("_file", "block").agg(
        *(max_by(f"after.{name}", "line").alias(name) for name in _QUOTE_STATE_COLUMNS),
        *(
            F.max(name).alias(name)
            for name in ("closes", "if_outside", "if_inside", "in_tail")
        ),
    )
    file_window = Window.partitionBy("_file")
    running_window = file_window.orderBy("block")
    closed_later = count_if("closes").over(file_window) > count_if("closes").over(
        running_window
    )
    states = {
        "opens_inside": col("before.from_outside"),
        "tail_inside": col("after.from_outside") & closed_later,
    }
    offset = (
        F.sum(_count_record_starts()).over(running_window) - _count_record_starts()
    ).alias("records_before")
    blocks = _with_quote_transitions(totals, running_window).withColumns(states)
    return blocks.select("_file", "block", *states, offset)


def _with_quote_transitions(blocks: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the state transitions in `_QUOTE_STATE_COLUMNS` across blocks.

    `before` covers all preceding blocks, and `after` also includes the current one. Each block
    preserves, flips or overwrites the quote state.
    """
    outside, inside = map(col, _QUOTE_STATE_COLUMNS)
    flipped = col("flipped")
    last_reset = last(when(outside == inside, outside != flipped), True).over(window)
    end_states = (
        coalesce(last_reset, lit(start)) != flipped for start in (False, True)
    )
    unchanged = struct(
        lit(False).alias(_QUOTE_STATE_COLUMNS[0]),
        lit(True).alias(_QUOTE_STATE_COLUMNS[1]),
    )
    return (
        blocks.withColumn("flipped", count_if(outside & ~inside).over(window) % 2 == 1)
        .withColumn(
            "after",
            struct(
                *(
                    state.alias(name)
                    for state, name in zip(end_states, _QUOTE_STATE_COLUMNS)
                )
            ),
        )
        .withColumn("before", coalesce(lag("after").over(window), unchanged))
    )


def _ends_inside_quotes(transition_column: str, opens_inside: Column) -> Column:
    from_outside, from_inside = (
        col(transition_column)[name] for name in _QUOTE_STATE_COLUMNS
    )
    return when(opens_inside, from_inside).otherwise(from_outside)


def _count_record_starts() -> Column:
    before_tail = when(col("opens_inside"), col("if_inside")).otherwise(
        col("if_outside")
    )
    return before_tail + when(col("tail_inside"), 0).otherwise(col("in_tail"))
