"""Unsupervised probabilistic record linkage between sign-ups and the ledger.

This is a hit-miss model (Copas and Hilton, 1990). A sign-up comes from either a new or a returning
patron. A returning patron repeats each field of their record with some probability, and every other
field is drawn from the ledger's value distribution. Agreement is therefore weighted by rarity: a
shared desk address or a common name carries almost no weight, without any frequency threshold.

For each sign-up, the model only needs the number of ledger records that agree on each subset of its
fields. These counts come from group sizes, so all pairs are accounted for without generating any.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, product
from math import ceil, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    isnotnull,
    lit,
    log2,
    map_from_entries,
    nullif,
    posexplode,
    struct,
    substring_index,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from rollbook.functions.text import mailbox_name, with_normalized_text
from rollbook.operators.rows import union_tables
from rollbook.operators.skew import (
    find_oversized_keys,
    salted_lookup_join,
    get_shuffle_partitions,
)
from rollbook.schema import NAME, PERSON_KEY
from rollbook.sources.tables import read_tables
from rollbook.storage.scratch import materialize, scratch_scope, stores_result

FIELDS = (*NAME, "mailbox", "department")
# Agreement patterns: every subset of the fields, starting with the empty one.
PATTERNS = [
    list(compress(FIELDS, bits)) for bits in product([0, 1], repeat=len(FIELDS))
]
# Upper bound on the average number of profiles a task holds in memory. Larger tables get more tasks.
PROFILES_PER_TASK = 200_000

_PROFILE = "profile"
_COARSE_PROFILE = "outline"
# High-cardinality fields. Profiles are repartitioned by each of them in turn.
_BLOCKING_FIELDS = ("last_name", "mailbox", "first_name")
# Aggregates computed over the ledger profiles that agree on a pattern.
_AGGREGATIONS = {"profiles": F.sum, "rows": F.sum, "latest": F.max}
_BATCH_ROWS = 10_000
_MAX_ITERATIONS = 50
_TOLERANCE = 2e-3


@dataclass(frozen=True)
class MatchModel:
    """The fraction of sign-ups from `returning` patrons, and each field's `repeat` probability."""

    returning: float
    repeat: dict[str, float]

    def odds(self) -> list[Column]:
        """Return, per pattern, the odds that a patron returned and repeated exactly those fields."""
        prior_odds = self.returning / (1 - self.returning)

        def field_probability(name: str, repeated: bool) -> Column | float:
            rate = self.repeat[name]
            return rate if repeated else when(isnotnull(name), 1 - rate).otherwise(1.0)

        return [
            col("lifts")[i]
            * prior_odds
            * prod(field_probability(name, name in pattern) for name in FIELDS)
            for i, pattern in enumerate(PATTERNS)
        ]

    def bits(self, name: str, agrees: bool) -> Column:
        """Return a field's match weight in bits, or null if the field is blank."""
        hit_ratio = (
            try_divide(lit(self.repeat[name]), _random_match_probability(name))
            if agrees
            else lit(0.0)
        )
        return when(isnotnull(name), log2(hit_ratio + 1 - self.repeat[name]))


def build_linkage_records(signups: DataFrame, ledger: DataFrame) -> DataFrame:
    """Union both tables into records of `signup_id` or `row_id`, field hashes and a profile hash.

    Fields are normalized, and any `+tag` is stripped from the mailbox. Blank fields become null
    and never match.
    """
    input_cols = (*PERSON_KEY, "department")
    combined = union_tables(
        signups.select("signup_id", *input_cols), ledger.select("row_id", *input_cols)
    )
    combined = combined.withColumn(
        "mailbox", substring_index(mailbox_name("email"), "+", 1)
    )
    field_hashes = (
        when(col(name) != "", xxhash64(name)).alias(name) for name in FIELDS
    )
    normalized = with_normalized_text(combined, {name: name for name in FIELDS})
    profile_hash = xxhash64(*FIELDS).alias(_PROFILE)
    return materialize(
        normalized.select("signup_id", "row_id", profile_hash, *field_hashes).distinct()
    )


def compute_match_evidence(records: DataFrame) -> DataFrame:
    """Compute ledger statistics for each distinct sign-up `profile`, as arrays over `PATTERNS`.

    `shares` is the fraction of distinct ledger profiles that agree on the pattern, so retries do
    not inflate it. `lifts` is its ratio to the fraction expected if fields were independent. `rows`
    counts the agreeing ledger rows, and `latest` is their highest row id. `chances` holds the
    random match probability for each of `FIELDS`.

    Profiles are shuffled once per blocking field rather than once per pattern. Patterns made up
    only of the department and hot keys (too frequent for one task) are aggregated by coarse profile.
    """
    row_count = nullif(F.count("row_id"), lit(0)).alias("rows")
    has_signup = bool_or(isnotnull("signup_id")).alias("wanted")
    profiles = records.groupBy(_PROFILE, *FIELDS).agg(
        row_count, F.max("row_id").alias("latest"), has_signup
    )
    profiles = materialize(profiles).withColumn("profiles", when(isnotnull("rows"), 1))
    ledger_profiles = profiles.filter(isnotnull("rows"))
    total = max(ledger_profiles.count(), 1)
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    tasks = max(parallelism, ceil(profiles.count() / PROFILES_PER_TASK))
    # Each field has at most one hot key per task or per shuffle partition, whichever count is larger.
    n_partitions = max(tasks, get_shuffle_partitions(profiles))
    hot_key_rows = {
        f: find_oversized_keys(profiles, [f], n_partitions).dropna().collect()
        for f in _BLOCKING_FIELDS
    }
    hot_keys = {f: [row[f] for row in rows] for f, rows in hot_key_rows.items()}
    joined = salted_lookup_join(
        _aggregate_by_block(profiles, hot_keys, tasks)
        .filter("wanted")
        .select("*", _coarse_profile(hot_keys)),
        materialize(_aggregate_by_coarse_profile(profiles, hot_keys)),
        [_COARSE_PROFILE],
        spread_by=_PROFILE,
        like=profiles.filter("wanted").select(_coarse_profile(hot_keys)),
    )

    def pattern_aggregates(name: str) -> list[Column]:
        return [
            coalesce(f"{name}_{i}", try_element_at("tallies", lit(i))[name])
            for i in range(len(PATTERNS))
        ]

    def lift(i: int) -> Column:
        expected_share = prod(
            map(_random_match_probability, PATTERNS[i]), start=lit(1.0)
        )
        return coalesce(col("shares")[i] / expected_share, lit(0.0))

    evidence = joined.select(
        _PROFILE,
        *FIELDS,
        array(*(count / total for count in pattern_aggregates("profiles"))).alias(
            "shares"
        ),
        *(array(*pattern_aggregates(name)).alias(name) for name in ("rows", "latest")),
    )
    discounts = _estimate_discounts(ledger_profiles)
    random_match_probs = (
        col("shares")[PATTERNS.index([f])] - discounts.get(f, 0) / total for f in FIELDS
    )
    lifts = array(*map(lift, range(len(PATTERNS))))
    return materialize(
        evidence.withColumn("chances", array(*random_match_probs)).withColumn(
            "lifts", lifts
        )
    )


def fit_match_model(profiles: DataFrame) -> MatchModel:
    """Fit the model to all match evidence by expectation maximization, with one scan per iteration."""
    rates = np.array([0.1, *[0.8] * len(FIELDS)])
    odds = [col(f"odds_{i}") for i in range(len(PATTERNS))]
    match_probability = sum(odds) / (1 + sum(odds))
    agg_exprs = [F.sum(match_probability), F.count("*")]
    for name in FIELDS:
        repeat_odds = sum(
            odds[i] for i, pattern in enumerate(PATTERNS) if name in pattern
        )
        agg_exprs += [
            F.sum(repeat_odds / (1 + sum(odds))),
            F.sum(when(isnotnull(name), match_probability)),
        ]

    for _ in range(_MAX_ITERATIONS):
        odds_cols = {
            f"odds_{i}": column
            for i, column in enumerate(_model_from_rates(rates).odds())
        }
        totals = profiles.withColumns(odds_cols).select(*agg_exprs).first()
        numerators, denominators = (
            np.array([total or 0.0 for total in totals]).reshape(-1, 2).T
        )
        # Smooth with a pseudocount of 0.5 per outcome so that no rate reaches 0 or 1.
        rates, previous_rates = (numerators + 0.5) / (denominators + 1), rates
        if np.abs(rates - previous_rates).max() < _TOLERANCE:
            break
    return _model_from_rates(rates)


def find_best_matches(
    profiles: DataFrame, model: MatchModel, min_probability: float = 0.5
) -> DataFrame:
    """Return the best match for each profile with a match probability of at least `min_probability`.

    `agreeing` lists the fields that the top-scoring ledger rows share with the profile, and
    `match_weight` is their score in bits. `equal_matches` counts those rows, and `ledger_row_id` is
    the latest of them.
    """

    def build_candidate(i: int, pattern: list[str]) -> Column:
        weight = sum(
            coalesce(model.bits(name, name in pattern), lit(0.0)) for name in FIELDS
        )
        latest_row_id = col("latest")[i].alias("row_id")
        candidate = struct(weight.alias("weight"), latest_row_id, lit(i).alias("i"))
        return when(latest_row_id.isNotNull(), candidate)

    candidates = [
        build_candidate(i, pattern) for i, pattern in enumerate(PATTERNS) if pattern
    ]
    scored = profiles.withColumns(
        {"odds": sum(model.odds()), "best": greatest(*candidates)}
    )
    matches = scored.select(
        _PROFILE,
        col("best.row_id").alias("ledger_row_id"),
        (col("odds") / (1 + col("odds"))).alias("match_probability"),
        col("best.weight").alias("match_weight"),
        # A profile that shares no field with the ledger has no best candidate.
        get(lit(PATTERNS[1:]), col("best.i") - 1).alias("agreeing"),
        get("rows", col("best.i")).alias("equal_matches"),
    )
    return (
        materialize(matches)
        .filter(col("match_probability") >= min_probability)
        .dropna()
    )


@stores_result
def learn_patron_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `signups` that probably match a person in `ledger`, with the evidence for each."""
    records = build_linkage_records(*read_tables(spark, data_dir, "signups", "ledger"))
    profiles = compute_match_evidence(records)
    signups = records.filter(isnotnull("signup_id")).select(_PROFILE, "signup_id")
    matches = find_best_matches(profiles, fit_match_model(profiles))
    return salted_lookup_join(
        signups, matches, [_PROFILE], "inner", spread_by="signup_id"
    ).drop(_PROFILE)


@scratch_scope()
def patron_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-field agreement and disagreement weights that `learn_patron_matches` learns.

    `strangers` is the probability that a field agrees by chance. `agreement_bits` is the mean
    weight over the values that sign-ups share with the ledger.
    """
    profiles = compute_match_evidence(
        build_linkage_records(*read_tables(spark, data_dir, "signups", "ledger"))
    )
    model = fit_match_model(profiles)

    def column_means(exprs) -> Column:
        return array(*(coalesce(avg(expr), lit(0.0)) for expr in exprs))

    random_match_probs = (
        when(isnotnull(name), coalesce(_random_match_probability(name), lit(0.0)))
        for name in FIELDS
    )
    weights = (model.bits(name, agrees=True) for name in FIELDS)
    u_probs, mean_weights = map(
        np.array,
        profiles.select(
            column_means(random_match_probs), column_means(weights)
        ).first(),
    )
    miss_rates = 1 - np.array(list(model.repeat.values()))
    columns = {
        "field": FIELDS,
        "same_person": 1 - miss_rates * (1 - u_probs),
        "strangers": u_probs,
        "agreement_bits": mean_weights,
        "disagreement_bits": np.log2(miss_rates),
    }
    return spark.createDataFrame(pa.table(columns))


def _model_from_rates(rates: np.ndarray) -> MatchModel:
    returning_rate, *repeat_rates = rates.tolist()
    return MatchModel(returning_rate, dict(zip(FIELDS, repeat_rates)))


def _estimate_discounts(ledger_profiles: DataFrame) -> dict[str, float]:
    """Estimate, per field, how much a value's ledger count overstates its random match frequency.

    This is absolute discounting (Ney, Essen and Kneser, 1994). The discount is near 1 for a field
    whose values are mostly unique, so agreement on even one such value is strong evidence.
    """
    field_values = (
        ledger_profiles.select(*FIELDS).unpivot([], None, "field", "value").dropna()
    )
    singletons, doubletons = (
        count_if(col("count") == frequency) for frequency in (1, 2)
    )
    counts_by_field = field_values.groupBy("field", "value").count().groupBy("field")
    return dict(
        counts_by_field.agg(singletons / (singletons + 2 * doubletons + 1)).collect()
    )


def _random_match_probability(name: str) -> Column:
    """Return the probability that a field agrees by chance, or null if no ledger row has its value."""
    return col("chances")[FIELDS.index(name)]


def _aggregate_by_block(
    profiles: DataFrame, hot_keys: dict[str, list[int]], tasks: int
) -> DataFrame:
    """Add `<aggregate>_<i>` for each pattern i, null unless it has a blocking key that is not hot.

    Profiles that agree on a pattern agree on each of its fields, so one shuffle by a field covers
    all patterns containing it. Profiles with a hot or null key are partitioned by profile hash and
    pass through. Tasks use hash aggregation, since windows would repeatedly sort and spill the wide
    rows.
    """

    def missing_columns(df: DataFrame, patterns: Iterable[int]) -> list[str]:
        col_names = (f"{name}_{i}" for i in patterns for name in _AGGREGATIONS)
        return [col_name for col_name in col_names if col_name not in df.columns]

    pending_patterns = all_patterns = range(len(PATTERNS))
    for field in _BLOCKING_FIELDS:
        is_blockable = isnotnull(field) & ~col(field).isin(hot_keys[field])
        partition_key = when(is_blockable, col(field)).otherwise(col(_PROFILE))
        field_patterns = [i for i in pending_patterns if field in PATTERNS[i]]
        new_cols_ddl = (
            f"{col_name} bigint"
            for col_name in missing_columns(profiles, field_patterns)
        )
        schema = ", ".join([profiles.schema.toDDL(), *new_cols_ddl])
        partitioned = profiles.repartition(tasks, partition_key).withColumn(
            "asks", is_blockable & col("wanted")
        )
        profiles = partitioned.mapInArrow(
            partial(_aggregate_patterns, field_patterns), schema
        )
        if not hot_keys[field]:
            pending_patterns = [i for i in pending_patterns if i not in field_patterns]
    null_cols = dict.fromkeys(
        missing_columns(profiles, all_patterns), lit(None).cast("bigint")
    )
    return profiles.withColumns(null_cols).drop(*_AGGREGATIONS)


def _aggregate_patterns(
    patterns: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the partition's ledger aggregates for `patterns` to each profile where `asks` is true."""
    if not (batches := list(batches)):
        return
    partition = pa.concat_batches(batches)
    batches.clear()
    columns = dict(zip(partition.column_names, partition.columns))
    needs_aggregates = np.asarray(columns.pop("asks"))
    in_ledger = np.asarray(partition["rows"].is_valid())
    row_counts, latest_row_ids = (
        partition[name].filter(in_ledger).to_numpy() for name in ("rows", "latest")
    )
    codes = {name: _factorize(partition[name]) for name in FIELDS}
    for i in patterns:
        key_codes, *remaining_codes = (codes[name] for name in PATTERNS[i])
        for field_codes in remaining_codes:
            key_codes = _factorize(
                pc.add(pc.multiply(key_codes, len(partition)), field_codes)
            )
        # Profiles with a null field go to a sentinel group whose aggregates are discarded.
        group_ids = key_codes.fill_null(len(partition)).to_numpy()
        aggregates = {
            name: np.zeros(len(partition) + 1, np.int64) for name in _AGGREGATIONS
        }
        aggregates["latest"].fill(np.iinfo(np.int64).min)
        np.add.at(aggregates["profiles"], group_ids[in_ledger], 1)
        np.add.at(aggregates["rows"], group_ids[in_ledger], row_counts)
        np.maximum.at(aggregates["latest"], group_ids[in_ledger], latest_row_ids)
        has_match = (
            needs_aggregates
            & (group_ids < len(partition))
            & (aggregates["profiles"][group_ids] > 0)
        )
        for name, group_values in aggregates.items():
            col_name = f"{name}_{i}"
            values = pa.array(group_values[group_ids], mask=~has_match)
            columns[col_name] = (
                pc.coalesce(columns[col_name], values)
                if col_name in columns
                else values
            )
    yield from pa.table(columns).to_batches(_BATCH_ROWS)


def _factorize(values: pa.Array) -> pa.Array:
    """Dictionary-encode values as zero-based integer codes, preserving nulls."""
    return values.dictionary_encode().indices.cast(pa.int64())


def _coarse_profile(hot_keys: dict[str, list[int]]) -> Column:
    """Return a profile's `FIELDS` as an array, with null for blocking keys not in `hot_keys`."""
    masked_fields = (
        when(col(f).isin(hot_keys[f]), col(f)) if f in hot_keys else f for f in FIELDS
    )
    return array(*masked_fields).alias(_COARSE_PROFILE)


def _aggregate_by_coarse_profile(
    profiles: DataFrame, hot_keys: dict[str, list[int]]
) -> DataFrame:
    """For each coarse sign-up profile, map the patterns it covers to their aggregates in `tallies`."""
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in _AGGREGATIONS.items()]
    coarse_profiles = profiles.groupBy(_coarse_profile(hot_keys)).agg(
        *agg_exprs, bool_or("wanted").alias("wanted")
    )
    fields = {name: col(_COARSE_PROFILE)[i] for i, name in enumerate(FIELDS)}
    exploded = _explode_pattern_keys(materialize(coarse_profiles).withColumns(fields))
    ledger_aggregates = (
        exploded.filter(isnotnull("rows")).groupBy("pattern", "key").agg(*agg_exprs)
    )
    signup_keys = exploded.filter("wanted").select(_COARSE_PROFILE, "pattern", "key")
    joined = salted_lookup_join(
        signup_keys,
        ledger_aggregates,
        ["pattern", "key"],
        "inner",
        spread_by=_COARSE_PROFILE,
    )
    entries = collect_list(struct("pattern", struct(*_AGGREGATIONS)))
    return joined.groupBy(_COARSE_PROFILE).agg(
        map_from_entries(entries).alias("tallies")
    )


def _explode_pattern_keys(records: DataFrame) -> DataFrame:
    """Explode each record into one row per `pattern` with no null fields, hashing them into `key`."""

    def pattern_key(pattern: list[str]) -> Column:
        all_non_null = lit(True)
        for name in pattern:
            all_non_null &= isnotnull(name)
        return when(all_non_null, xxhash64(lit(0), *pattern))

    keys = posexplode(array(*map(pattern_key, PATTERNS))).alias("pattern", "key")
    return records.select("*", keys).filter(isnotnull("key"))
