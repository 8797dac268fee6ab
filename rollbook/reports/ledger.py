"""Ledger reports: data quality issues from manual edits, and historical trends."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    date_format,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    struct,
    try_divide,
    when,
)

from rollbook.functions.cells import iso_date
from rollbook.functions.logs import logged_codes, true_condition_names
from rollbook.functions.text import (
    CLASS_SUFFIX,
    is_alumni_address,
    mail_domain,
    mailbox_name,
)
from rollbook.operators.ordering import with_neighbours, with_global_row_number
from rollbook.operators.rows import fill_null_strings
from rollbook.operators.rules import is_new
from rollbook.operators.skew import salted_lookup_join
from rollbook.policy import CURRENT, GRADUATED, NO, YES, Action, Flag, Label, Policy
from rollbook.schema import IDENTITY_KEY, MAILBOX_KEY, NAME, PERSON_KEY
from rollbook.sources.tables import read_table


def find_integrity_violations(ledger: DataFrame) -> DataFrame:
    """Return one row per record and failed integrity check."""
    records = fill_null_strings(ledger)
    followup_due = col("followup_due")
    row_checks = {
        "missing_number": isnull("number") & ~is_new(),
        "stale_email_local": col("email_local") != mailbox_name("email"),
        "unknown_label": ~col("label").isin(*Label),
        "bad_followup": (followup_due != "") & iso_date(followup_due).isNull(),
        "missing_processed": isnull("processed"),
    }

    def find_duplicates(
        df: DataFrame, keys: tuple[str, ...], violation: str
    ) -> DataFrame:
        duplicate_keys = (
            df.groupBy(*keys).count().filter(col("count") > 1).select(*keys)
        )
        duplicates = salted_lookup_join(
            df, duplicate_keys, keys, "left_semi", spread_by="row_id"
        )
        return duplicates.select("row_id", lit(violation).alias("problem"), "number")

    return (
        records.select(
            "row_id",
            explode(true_condition_names(row_checks)).alias("problem"),
            "number",
        )
        .union(
            find_duplicates(
                records.filter(col("number").isNotNull()),
                ("number",),
                "repeated_number",
            )
        )
        .union(find_duplicates(records, IDENTITY_KEY, "repeated_identity"))
    )


def ledger_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbering errors, duplicate identities and stale or invalid values in `reviewed`."""
    return find_integrity_violations(read_table(spark, data_dir, "reviewed"))


def find_number_gaps(ledger: DataFrame) -> DataFrame:
    """Return the ranges of unused record numbers between 1 and the maximum.

    Uses the gaps-and-islands technique: a used number minus its rank is the count of missing
    numbers below it, which is constant within an island of consecutive numbers. Each gap lies
    between one island and the next.
    """
    used_numbers = ledger.filter(col("number") > 0).select("number").distinct()
    islands = (
        with_global_row_number(used_numbers, ["number"], "rank")
        .groupBy(col("number") - col("rank"))
        .agg(
            F.min("number").alias("low"),
            F.max("number").alias("high"),
            F.min("rank").alias("at"),
        )
    )
    island_size = col("high") - col("low") + 1
    previous_islands = islands.select(
        (col("at") + island_size).alias("at"), col("high").alias("below")
    )
    gap_start = coalesce("below", lit(0)) + 1
    gap_end = col("low") - 1
    return (
        islands.filter(col("low") > 1)
        .join(previous_islands, "at", "left")
        .select(
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            (gap_end - gap_start + 1).alias("missing"),
        )
    )


def number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record number gaps left by deletions in `reviewed`."""
    return find_number_gaps(read_table(spark, data_dir, "reviewed"))


def find_unflagged_alumni_addresses(
    ledger: DataFrame, policy: Policy = CURRENT
) -> DataFrame:
    """Return records with a class year in their email address but no ALUMNI_EMAIL warning."""
    candidates = fill_null_strings(ledger.filter(col("email").rlike(CLASS_SUFFIX)))
    return candidates.filter(~col("warnings").contains(Flag.ALUMNI_EMAIL)).select(
        "row_id",
        "email",
        regexp_extract("email", CLASS_SUFFIX, 1).alias("class_year"),
        is_alumni_address("email", policy).alias("fits_pattern"),
        (col("grad_year") == GRADUATED).alias("confirmed"),
    )


def missed_alumni_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report addresses in `reviewed` that nearly match the alumni pattern or lost their warning."""
    return find_unflagged_alumni_addresses(read_table(spark, data_dir, "reviewed"))


def find_reregistrations(ledger: DataFrame) -> DataFrame:
    """Compare each repeat registration of an email local part with the previous registration."""
    registrations = fill_null_strings(
        ledger.filter((col("email_local") != "") & isnotnull("processed"))
    )
    registrations = registrations.select(
        "row_id", *MAILBOX_KEY, "processed", "label", array(*NAME).alias("name")
    )
    history = with_neighbours(
        registrations, MAILBOX_KEY, ["processed", "row_id"], ["name", "label"]
    )
    return history.filter(col("place") > 1).select(
        "row_id",
        "email_local",
        col("place").alias("visit_no"),
        col("previous.row_id").alias("previous_row_id"),
        col("first.row_id").alias("first_row_id"),
        date_diff("processed", "previous.processed").alias("days_since"),
        (col("name") != col("previous.name")).alias("name_changed"),
        (col("label") != col("previous.label")).alias("label_changed"),
    )


def reregistration_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeat registrations in `ledger`, with elapsed days and name or label changes."""
    return find_reregistrations(read_table(spark, data_dir, "ledger"))


def profile_email_domains(ledger: DataFrame) -> DataFrame:
    """Count records, distinct addresses and review findings per email domain."""
    grad_year = col("grad_year")
    counts = (
        fill_null_strings(ledger)
        .groupBy(mail_domain("email").alias("mail_domain"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("email").alias("addresses"),
            count_if(grad_year != "").alias("looked_up"),
            count_if(grad_year == GRADUATED).alias("alumni"),
            count_if(col("has_duplicate") == YES).alias("duplicates"),
        )
    )
    return counts.withColumn("alumni_share", try_divide("alumni", "looked_up"))


def email_domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alumni and duplicate accounts in `reviewed` by email domain."""
    return profile_email_domains(read_table(spark, data_dir, "reviewed"))


def find_licensed_alumni(ledger: DataFrame) -> DataFrame:
    """Return alumni who hold licenses, based on their latest known status and license values."""

    def get_latest_row_id(condition: Column) -> Column:
        return F.max(when(condition, col("row_id")))

    grad_year = col("grad_year")
    has_licenses = col("has_licenses")
    status_row_id = get_latest_row_id(grad_year != "")
    license_row_id = get_latest_row_id(has_licenses.isin(YES, NO))
    is_graduate = get_latest_row_id(grad_year == GRADUATED) == status_row_id
    is_licensed = get_latest_row_id(has_licenses == YES) == license_row_id
    unassign_logged = (
        get_latest_row_id(col("actions").contains(Action.UNASSIGN_LICENSES))
        >= license_row_id
    )
    ledger_by_person = (
        fill_null_strings(ledger.filter(col("email") != ""))
        .groupBy(*PERSON_KEY)
        .agg(
            license_row_id.alias("license_row_id"),
            status_row_id.alias("status_row_id"),
            count("*").alias("row_count"),
            unassign_logged.eqNullSafe(True).alias("unassign_logged"),
            (is_graduate & is_licensed).alias("listed"),
        )
    )
    return ledger_by_person.filter("listed").select(
        "license_row_id", "status_row_id", *PERSON_KEY, "row_count", "unassign_logged"
    )


def alumni_license_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alumni in `reviewed` who retain licenses because rules are evaluated per record."""
    return find_licensed_alumni(read_table(spark, data_dir, "reviewed"))


def count_codes_by_month(ledger: DataFrame) -> DataFrame:
    """Return each log code's occurrence count and share of records per intake month."""

    def build_code_list(log_column: str, once_per_row: bool) -> Column:
        codes = (
            array_distinct(logged_codes(log_column))
            if once_per_row
            else logged_codes(log_column)
        )
        return struct(
            lit(log_column).alias("log_name"),
            lit(once_per_row).alias("once"),
            codes.alias("codes"),
        )

    month = coalesce(date_format("processed", "yyyy-MM"), lit("")).alias("intake_month")
    code_lists = [
        build_code_list(log_column, once_per_row)
        for log_column in ("warnings", "actions")
        for once_per_row in (False, True)
    ]
    code_counts = (
        ledger.select(month, array(*code_lists).alias("lists"))
        .select("intake_month", inline("lists"))
        .select("intake_month", "log_name", "once", explode("codes").alias("code"))
        .groupBy("intake_month", "log_name", "code")
        .agg(
            count_if(~col("once")).alias("mentions"),
            count_if("once").alias("row_count"),
        )
    )
    # Small enough to broadcast: one row per calendar month.
    monthly_totals = broadcast(ledger.groupBy(month).count())
    joined = code_counts.join(monthly_totals, "intake_month")
    return joined.withColumn("share", col("row_count") / col("count")).drop("count")


def log_code_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trends for the warning and action codes in `ledger`."""
    return count_codes_by_month(read_table(spark, data_dir, "ledger"))
