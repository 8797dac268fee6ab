"""Compare a small batch against a large history table without shuffling the history."""

from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from rollbook.operators.skew import is_broadcastable, salted_lookup_join
from rollbook.schema import MAILBOX_KEY, PERSON_KEY
from rollbook.storage.scratch import materialize

# Maximum batch size for which the key hashes are broadcast.
MAX_BATCH_ROWS = 1_000_000
# Minimum history-to-batch row ratio at which prefiltering is worth its overhead.
MIN_RATIO = 20

_HASH = "_hash"
# Review and assessment never modify these columns. Others, such as the label, may be corrected.
_STABLE_COLUMNS = (*PERSON_KEY, *MAILBOX_KEY)


def _is_much_larger(history: DataFrame, batch: DataFrame) -> bool:
    """Check that `history` is too large to broadcast and much larger than a broadcastable batch."""
    if is_broadcastable(history):
        return False
    history_count = history.count()
    batch_limit = (
        MAX_BATCH_ROWS
        if history_count >= MAX_BATCH_ROWS * MIN_RATIO
        else history_count // MIN_RATIO
    )
    # Unlike count(), this stops scanning once the batch exceeds the limit. It reads no columns.
    return not batch.select().offset(batch_limit).take(1)


def prefilter_history(
    history: DataFrame, batch: DataFrame, key_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Prefilter `history`, keeping every key it shares with the batch for each of `key_sets`.

    If the batch is small enough, a single scan filters the history down to those keys.
    Otherwise the history is returned unchanged, and callers shuffle its distinct keys.
    """
    if not _is_much_larger(history, batch):
        return history

    markers = {f"_wanted_{i}": keys for i, keys in enumerate(key_sets)}
    for marker, keys in markers.items():
        batch_hashes = broadcast(batch.select(xxhash64(*keys).alias(marker)).distinct())
        history = history.join(batch_hashes, xxhash64(*keys) == col(marker), "left")

    def nullify_unmatched(name: str) -> Column:
        """Null out values outside any matched key, so a hot key's rows deduplicate to one."""
        column_markers = (marker for marker, keys in markers.items() if name in keys)
        return when(coalesce(*column_markers).isNotNull(), col(name)).alias(name)

    return materialize(
        history.select(
            *map(nullify_unmatched, dict.fromkeys(chain(*key_sets)))
        ).distinct()
    )


def key_date_ranges(
    history: DataFrame, backlog: DataFrame, key_sets: Sequence[Sequence[str]], day: str
) -> DataFrame:
    """Return the `first_day` and `last_day` of each key hash in the backlog.

    Keys that occur on a single `day` and not in `history` have no earlier match and are excluded.
    """
    hashes = explode(array(*map(_stable_key_hash, key_sets))).alias(_HASH)
    combined = backlog.select(hashes, day).unionByName(
        history.select(hashes), allowMissingColumns=True
    )
    date_ranges = combined.groupBy(_HASH).agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        bool_or(isnull(day)).alias("known"),
    )
    first_day = col("first_day")
    last_day = col("last_day")
    recurring = date_ranges.filter(
        (first_day < last_day) | (last_day.isNotNull() & col("known"))
    )
    return materialize(recurring.drop("known"))


def shared_keys(
    history: DataFrame, spans: DataFrame, key_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the `history` keys found by `key_date_ranges`, with their `first_day` and `last_day`.

    Each row holds a key from one of `key_sets`, with nulls in the other key columns.
    """

    def build_key_struct(keys: Sequence[str]) -> Column:
        names = dict.fromkeys(chain(*key_sets))
        fields = (when(lit(name in keys), col(name)).alias(name) for name in names)
        return struct(_stable_key_hash(keys).alias(_HASH), *fields)

    keyed = history.select("row_id", inline(array(*map(build_key_struct, key_sets))))
    matched = salted_lookup_join(keyed, spans, [_HASH], "inner", spread_by="row_id")
    return matched.drop(_HASH, "row_id").distinct()


def _stable_key_hash(keys: Sequence[str]) -> Column:
    stable_columns = (
        col(name).cast("string") for name in keys if name in _STABLE_COLUMNS
    )
    return xxhash64(lit(",".join(keys)), *stable_columns)
