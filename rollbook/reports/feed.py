"""Reports on delivery reliability and schema drift in the vendor feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    count,
    count_distinct,
    date_diff,
    explode,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring_index,
)

from rollbook.functions import csv
from rollbook.functions.cells import iso_date
from rollbook.operators.intake import is_tagged, tag_signups
from rollbook.operators.rows import keep_first
from rollbook.operators.skew import salted_lookup_join
from rollbook.policy import DEFAULT_RUN_DATE
from rollbook.schema import IDENTITY_KEY
from rollbook.sources.tables import read_table
from rollbook.storage.scratch import materialize, stores_result

DEFAULT_PERIOD_START = date(2025, 11, 20)


def compare_header_layouts(feed_files: DataFrame) -> DataFrame:
    """Compare each distinct header with the most common one for added, dropped or moved columns."""
    headers = feed_files.select(
        "file_path", "file_id", csv.first_record(col("csv_text")).alias("record")
    )
    layouts = (
        keep_first(headers, ["file_path"], "file_id")
        .filter(col("record").isNotNull())
        .groupBy(csv.fields(col("record")).alias("header"))
        .agg(F.min("file_id").alias("first_file_id"), count("*").alias("file_count"))
    )
    baseline = layouts.select(
        min_by("header", struct(-col("file_count"), "first_file_id"))
    )
    is_reordered = array_intersect("header", "usual") != array_intersect(
        "usual", "header"
    )
    return layouts.withColumn("usual", baseline.scalar()).select(
        "first_file_id",
        "header",
        "file_count",
        sort_array(array_except("header", "usual")).alias("added"),
        sort_array(array_except("usual", "header")).alias("dropped"),
        is_reordered.alias("reordered"),
    )


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift in `feed_files` for review before it adds columns to the ledger."""
    return compare_header_layouts(read_table(spark, data_dir, "feed_files"))


def summarize_deliveries(
    signups: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return file counts, sign-up counts and delivery delay per source and day in a date range.

    Only files named `<source>_<yyyyMMdd>...` are counted. Days with no file are included.
    """
    file_stats = signups.groupBy("file_name").agg(
        count_distinct("signup_id").alias("signups"),
        F.min("received_at").alias("received_at"),
    )
    date_digits = regexp_extract("file_name", r"\A[^_]*_([0-9]{8})", 1)
    dated_files = (
        materialize(file_stats)
        .withColumns(
            {
                "source_name": substring_index("file_name", "_", 1),
                "file_day": iso_date(
                    regexp_replace(date_digits, "(....)(..)(..)", "$1-$2-$3")
                ),
            }
        )
        .filter(col("file_day").isNotNull())
    )
    deliveries = dated_files.groupBy("source_name", "file_day").agg(
        count("*").alias("file_count"),
        F.sum("signups").alias("signup_count"),
        date_diff(F.min("received_at"), "file_day").alias("days_late"),
    )
    date_range = explode(sequence(lit(start_date), lit(end_date)))
    date_spine = (
        dated_files.select("source_name").distinct().withColumn("file_day", date_range)
    )
    calendar = date_spine.join(deliveries, ["source_name", "file_day"], "left")
    return calendar.na.fill(0, ["file_count", "signup_count"])


def feed_delivery_gaps(
    spark: SparkSession,
    data_dir: str,
    start_date: date = DEFAULT_PERIOD_START,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Report which daily source files for `signups` were on time, late or missing."""
    return summarize_deliveries(
        read_table(spark, data_dir, "signups"), start_date, run_date
    )


@stores_result
def repeats_between_batches(signups: DataFrame) -> DataFrame:
    """Count the identities in each batch that first appeared in another batch, per batch pair.

    Each identity pairs a batch only with the batch it first appeared in. The output therefore never
    has more rows than there are sign-ups, even if an identity is in every file. Batches with no
    identities in common are not paired.
    """
    tagged = tag_signups(signups).filter(is_tagged())
    batch_identities = materialize(
        tagged.groupBy(*IDENTITY_KEY, "batch_id").agg(F.min("signup_id").alias("at"))
    )
    first_batches = batch_identities.groupBy(*IDENTITY_KEY).agg(
        min_by("batch_id", "at").alias("first_batch_id")
    )
    joined = salted_lookup_join(
        batch_identities, first_batches, IDENTITY_KEY, "inner", spread_by="at"
    )
    pair_counts = joined.groupBy("batch_id", "first_batch_id").agg(
        count("*").alias("repeated")
    )
    batch_sizes = batch_identities.groupBy("batch_id").agg(
        count("*").alias("identities")
    )
    return pair_counts.filter("batch_id != first_batch_id").join(
        batch_sizes, "batch_id"
    )


def resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which batches in `signups` overlap an earlier batch, and by how much."""
    return repeats_between_batches(read_table(spark, data_dir, "signups"))
