"""Feature definitions for the models. Each feature is a short string with few common values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    regexp_substr,
    substring_index,
    upper,
    when,
    xxhash64,
)

from rollbook.functions.text import (
    CLASS_SUFFIX,
    mail_domain,
    mailbox_name,
    strip_whitespace,
)
from rollbook.operators.skew import salted_lookup_join
from rollbook.policy import Flag
from rollbook.schema import NAME

FeatureColumns = dict[str, Column]


def shape(text: Column | str) -> Column:
    """Replace each word with `a` and each digit with `9`: `A.Byrne.wg19` becomes `a.a.a99`."""
    return regexp_replace(regexp_replace(text, r"[\p{L}\p{M}]+", "a"), "[0-9]", "9")


def form_features() -> FeatureColumns:
    """Return features of the form fields, excluding the label. Each anomaly affects only a few."""
    mailbox = mailbox_name("email")
    name = concat(*NAME)
    uniform_case = when(name == lower(name), "lower").when(name == upper(name), "upper")
    # A personal mailbox usually starts with part of the name, possibly after an initial.
    name_fragment = regexp_substr(lower(mailbox), lit("(?<=[a-z])[a-z]{2,}"))
    return {
        "mail_domain": regexp_replace(mail_domain("email"), "[0-9]+", "9"),
        "mailbox_shape": shape(mailbox),
        "mailbox_has_name": lower(name)
        .contains(name_fragment)
        .eqNullSafe(True)
        .cast("string"),
        "class_suffix": col("email").rlike(CLASS_SUFFIX).cast("string"),
        "email_tidy": (col("email") == _normalize_text("email")).cast("string"),
        "first_name_shape": shape("first_name"),
        "last_name_shape": shape("last_name"),
        "name_case": uniform_case.otherwise("mixed"),
        "name_in_ascii": (octet_length(name) == length(name)).cast("string"),
        "department": col("department"),
    }


def warning_features() -> FeatureColumns:
    """Return one feature per intake warning, plus one for their combination."""
    indicators = {
        code.lower(): col("warnings").contains(code).cast("string") for code in Flag
    }
    return {**indicators, "warning_mix": concat(*indicators.values())}


def with_shared_key_features(ledger: DataFrame) -> tuple[DataFrame, FeatureColumns]:
    """Return the ledger joined to its name and mailbox aggregates, and features derived from them.

    The features encode how many records share the key and whether any of them arrived earlier.
    """
    arrived_at = coalesce("registered_at", col("processed").cast("timestamp_ntz"))
    keys = {"name": NAME, "mailbox": [substring_index(mailbox_name("email"), "+", 1)]}
    keyed = joined = ledger.withColumns(
        {f"_{key}": _hash_key(parts) for key, parts in keys.items()}
    )
    features = {}
    for key in keys:
        size = col(f"_{key}_rows")
        first_seen = col(f"_{key}_since")
        key_stats = keyed.groupBy(f"_{key}").agg(
            count("*").alias(f"_{key}_rows"), F.min(arrived_at).alias(f"_{key}_since")
        )
        joined = salted_lookup_join(
            joined,
            key_stats.filter(size > 1),
            [f"_{key}"],
            spread_by="row_id",
            like=keyed,
        )
        size_bucket = when(size > 8, "many").when(size > 2, "few").when(size > 1, "two")
        features[f"same_{key}"] = concat_ws(
            " ", size_bucket, when(arrived_at > first_seen, "later")
        )
    return joined, {**features, "same_either": concat_ws("/", *features.values())}


def _normalize_text(text: Column | str) -> Column:
    return lower(strip_whitespace(text))


def _hash_key(parts: Sequence[Column | str]) -> Column:
    return xxhash64(*map(_normalize_text, parts))
