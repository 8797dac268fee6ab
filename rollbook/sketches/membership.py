"""A persisted Bloom filter of the ledger's identities.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits for an identity fall in
one 64-bit word. It can therefore be stored as a regular table of indexed words, about four bytes
per identity, that is built with an aggregation and probed with a join. Unlike a single bit array,
it never has to fit in the memory of one process.
"""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from rollbook.operators.rows import fill_null_strings
from rollbook.operators.skew import salted_lookup_join
from rollbook.schema import IDENTITY_KEY
from rollbook.sources.tables import read_tables
from rollbook.sources.versioned import Version, VersionedTable
from rollbook.storage.scratch import create_scratch_folder

# Together these give a false positive rate of about 1 in 600.
IDENTITIES_PER_WORD = 3
BITS_PER_IDENTITY = 7


def write_identity_filter(ledger: DataFrame, location: str) -> Version:
    """Write a Bloom filter of ledger identities as the next version of the table at `location`."""
    df = fill_null_strings(ledger)
    num_identities = df.select(approx_count_distinct(_identity_hash())).first()[0]
    num_words = max(1, ceil(num_identities / IDENTITIES_PER_WORD))
    bloom_filter = df.groupBy(_word_index(num_words)).agg(
        bit_or(_bit_mask()).alias("word")
    )
    return VersionedTable(ledger.sparkSession, location).publish(
        bloom_filter.sortWithinPartitions("word_no"), words=num_words
    )


def prescreen(signups: DataFrame, location: str) -> DataFrame:
    """Flag sign-ups with `maybe_known`. If false, the identity is definitely not in the ledger."""
    filter_table = VersionedTable(signups.sparkSession, location)
    word_index = _word_index(int(filter_table.head.notes["words"]))
    probes = fill_null_strings(signups).select(
        "signup_id", "email", word_index, _bit_mask().alias("bits")
    )
    deduped = probes.dropDuplicates(["signup_id"])
    probed = salted_lookup_join(
        deduped, filter_table.read(), ["word_no"], spread_by="signup_id", like=probes
    )
    all_bits_set = col("word").bitwiseAND(col("bits")).eqNullSafe(col("bits"))
    return probed.select("signup_id", "email", all_bits_set.alias("maybe_known"))


def approx_known_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Bloom filter and flag the `signups` that need checking against the full ledger."""
    signups, ledger = read_tables(spark, data_dir, "signups", "ledger")
    location = create_scratch_folder(spark, "filter")
    write_identity_filter(ledger, location)
    return prescreen(signups, location)


def _identity_hash() -> Column:
    return xxhash64(*IDENTITY_KEY)


def _word_index(num_words: int) -> Column:
    return pmod(_identity_hash(), lit(num_words)).alias("word_no")


def _bit_mask() -> Column:
    """Build the identity's 64-bit mask, taking each bit position from six bits of a second hash."""
    second_hash = xxhash64(_identity_hash())
    one = lit(1).cast("bigint")
    positions = (
        shiftright(second_hash, 6 * i).bitwiseAND(63) for i in range(BITS_PER_IDENTITY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
