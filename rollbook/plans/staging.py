"""Jobs that validate and stage vendor files before intake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, size

from rollbook.sources.feed import (
    missing_headers,
    parse_feed,
    get_rejections,
    get_staged_records,
)
from rollbook.sources.tables import read_table
from rollbook.sources.versioned import VersionedTable
from rollbook.storage.scratch import materialize, create_scratch_folder, scratch_scope


@scratch_scope()
def run_staging(feed: DataFrame, location: str) -> DataFrame:
    """Write a parsed feed's valid records to the staging table at `location` and return them.

    Rejected input is written to `<location>/quarantine` with a rejection reason.
    """
    spark = feed.sparkSession
    parsed_df = materialize(feed)
    VersionedTable(spark, f"{location}/quarantine").publish(get_rejections(parsed_df))
    staging_table = VersionedTable(spark, location)
    staging_table.publish(get_staged_records(parsed_df))
    return staging_table.read()


def run_validation(feed: DataFrame, location: str) -> DataFrame:
    """Write a validation report with one row per feed file to `location` and return it."""
    field_count_diff = size("fields") - size("header")
    file_stats_df = feed.groupBy("file_id", "file_path", "status", "header").agg(
        F.max("record_no").alias("records"),
        count_if(field_count_diff < 0).alias("short_records"),
        count_if(field_count_diff > 0).alias("long_records"),
    )
    report_table = VersionedTable(feed.sparkSession, location)
    report_table.publish(
        file_stats_df.withColumn("header", missing_headers()).withColumnRenamed(
            "header", "missing_columns"
        )
    )
    return report_table.read()


def read_signup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse `feed_files` using each file's own header and return the valid, tagged records."""
    feed_df = parse_feed(read_table(spark, data_dir, "feed_files"))
    return run_staging(feed_df, create_scratch_folder(spark, "staging"))


def validate_signup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, missing columns and malformed record counts for each of `feed_files`."""
    feed_df = parse_feed(read_table(spark, data_dir, "feed_files"))
    return run_validation(feed_df, create_scratch_folder(spark, "validation")).drop(
        "file_path"
    )
