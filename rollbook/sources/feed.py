"""Parse and validate the vendor's daily sign-up files and extract their sign-up records.

A parsed feed has the rows produced by `csv_files`, plus each file's `batch_id` and `status`.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from rollbook.functions.text import base_name
from rollbook.operators.intake import with_tag
from rollbook.operators.skew import materialize_unless_small
from rollbook.policy import CURRENT, Policy
from rollbook.schema import DELIVERY_COLUMNS, FEED_HEADERS, LEDGER_COLUMNS
from rollbook.sources.csv_files import (
    FileList,
    field,
    get_header_names,
    small_file_packing,
    parse_texts,
    read_files,
)
from rollbook.storage.scratch import materialize

OK = "ok"
FILE_ORDER = ("file_id", "record_no")


def parse_feed(feed_files: DataFrame) -> DataFrame:
    """Parse feed files from a DataFrame of `file_id`, `file_path` and `csv_text`."""
    files = feed_files.select("file_id", "file_path", "csv_text")
    return _with_status(parse_texts(_with_delivery_metadata(files, CURRENT)))


def read_feed(file_list: FileList, policy: Policy = CURRENT) -> DataFrame:
    """Parse feed files from storage, materializing the result so each file is read only once.

    An optional boolean column `repeat` marks files that were already delivered.
    """
    files = _with_delivery_metadata(file_list.files, policy)
    with small_file_packing(files.sparkSession):
        return materialize(_with_status(read_files(replace(file_list, files=files))))


def missing_headers() -> Column:
    """Return an array of the required headers that are missing from a file."""
    return array_except(lit(list(FEED_HEADERS)), coalesce("header", array()))


def get_staged_records(feed: DataFrame) -> DataFrame:
    """Return valid records, with other non-empty fields as sorted `header=value` in `extras`."""
    extra_fields = zip_with(
        "header",
        "fields",
        lambda name, value: when(
            ~name.isin(*FEED_HEADERS) & (value != ""), concat(name, lit("="), value)
        ),
    )
    return feed.filter(_is_valid_record()).select(
        "file_id",
        "record_no",
        "batch_id",
        *(field(header).alias(column) for header, column in FEED_HEADERS.items()),
        sort_array(array_compact(extra_fields)).alias("extras"),
    )


def to_tagged_signups(
    feed: DataFrame, order_by: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Convert valid records to sign-ups for intake, with one string column per header."""
    headers = {*FEED_HEADERS, *get_header_names(feed.filter(col("status") == OK))}
    return feed.filter(_is_valid_record()).select(
        struct(*order_by).alias("signup_id"),
        "batch_id",
        *(
            field(header).alias(header_to_column_name(header))
            for header in sorted(headers)
        ),
    )


def get_rejections(feed: DataFrame) -> DataFrame:
    """Return invalid files (`record_no` 0) and records with too many fields, with a `reason`."""
    status = col("status")
    reason = when(status != OK, when(col("record_no") == 0, status)).when(
        size("fields") > size("header"), "too_many_fields"
    )
    flagged = feed.select(
        "file_id", "file_path", "record_no", "fields", reason.alias("reason")
    )
    return flagged.filter(col("reason").isNotNull())


def header_to_column_name(header: str) -> str:
    """Map a header to a deterministic, unique ledger column name.

    `REGISTERED AT` becomes `registered_at`. A hash suffix is added if the normalized name loses
    information, does not start with a letter, or collides with a built-in ledger column.
    """
    if header in FEED_HEADERS:
        return FEED_HEADERS[header]
    name = "_".join(re.findall("[a-z0-9]+", header.lower())) or "column"
    is_canonical = name.upper().replace("_", " ") == header and name[0].isalpha()
    if is_canonical and name not in (*LEDGER_COLUMNS, *DELIVERY_COLUMNS):
        return name
    return f"{name}_{hashlib.sha256(header.encode()).hexdigest()[:8]}"


def _with_delivery_metadata(files: DataFrame, policy: Policy) -> DataFrame:
    """Add each file's batch tag and a `repeat` flag for paths that were already delivered."""
    tagged = with_tag(files, base_name("file_path"), "file_id", policy)
    if "repeat" in files.columns:
        return tagged
    first_deliveries = files.groupBy("file_path").agg(F.min("file_id").alias("file_id"))
    duplicates = files.select("file_id", lit(True).alias("repeat")).join(
        first_deliveries, "file_id", "left_anti"
    )
    return tagged.join(materialize_unless_small(duplicates), "file_id", "left")


def _with_status(records: DataFrame) -> DataFrame:
    status = (
        when(col("repeat"), "repeat")
        .when(col("batch_id") == "", "untagged")
        .when(isnull("header"), "empty")
        .when(size(missing_headers()) > 0, "missing_columns")
        .otherwise(OK)
    )
    return records.withColumn("status", status).drop("repeat")


def _is_valid_record() -> Column:
    has_valid_field_count = size("fields") <= size("header")
    return (col("status") == OK) & (col("record_no") > 0) & has_valid_field_count
