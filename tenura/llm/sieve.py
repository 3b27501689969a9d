"""A Bloom filter in plain SQL, to thin out a large table before it is shuffled for a join with a smaller one."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tenura.llm.documents import DOC, document_key, unique_column_name

SLOTS = 1 << 21
BROADCAST_KEYS = 500_000
_BITS_PER_KEY = 4


class BloomFilterSplit(NamedTuple):
    """Each row is in one of the two, and each reads the table for itself."""

    suspects: DataFrame
    cleared: DataFrame


def sieve(
    rows: DataFrame, wanted: DataFrame, key: str, slots: int = SLOTS
) -> BloomFilterSplit:
    """Split `rows` without a shuffle. The suspects are all those whose `key` occurs in `wanted`, and some others.

    Each wanted key sets four bits in one of `slots` 64-bit words. The table of these words is broadcast, and has at
    most `slots` rows however many keys there are. More keys only make more of the other rows suspect: under 0.1% with
    one key per slot, and about 6% with ten. The key needs the same type in both tables; null is a key like any other.
    """
    hashed = xxhash64(key)
    slot = unique_column_name(rows, "slot")
    bits = unique_column_name(rows, "bits")
    own_slot = pmod(shiftright(hashed, 6 * _BITS_PER_KEY), lit(slots))
    own_bits = _bloom_mask(hashed)
    words = broadcast(
        wanted.groupBy(own_slot.alias(slot)).agg(bit_or(own_bits).alias(bits))
    )
    all_set = (own_slot == col(slot)) & (own_bits.bitwiseAND(bitwise_not(bits)) == 0)
    return BloomFilterSplit(
        rows.join(words, all_set).drop(slot, bits),
        rows.join(words, all_set, "left_anti"),
    )


def exclude_documents(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows of the documents that the stored table `unwanted` does not name.

    A counted, short list of keys is broadcast. With a longer one, only the texts that the sieve suspects are shuffled.
    """
    key = unique_column_name(docs, DOC)
    keyed = docs.withColumn(key, document_key())
    keys = unwanted.select(col(DOC).alias(key))
    if unwanted.count() <= BROADCAST_KEYS:
        return docs.join(broadcast(keys), document_key() == col(key), "left_anti")
    suspects, cleared = sieve(keyed, keys, key)
    return cleared.drop(key).union(
        suspects.join(keys.hint("merge"), key, "left_anti").drop(key)
    )


def _bloom_mask(hashed: Column) -> Column:
    places = (
        shiftright(hashed, 6 * number).bitwiseAND(63).cast("int")
        for number in range(_BITS_PER_KEY)
    )
    single_bits = (
        call_function("shiftleft", lit(1).cast("long"), place) for place in places
    )
    return reduce(lambda left, right: left.bitwiseOR(right), single_bits)
