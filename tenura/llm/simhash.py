"""Near-duplicate detection with 64-bit SimHash fingerprints and meet-in-the-middle ball hashing."""

from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    struct,
)
from xxhash import xxh64_intdigest

from tenura.errors import InvalidInputError
from tenura.llm.components import connected_components
from tenura.llm.documents import DOC, document_key, select_row_per_result, text_or_empty
from tenura.sources.package import ship_package
from tenura.sources.scratch import materialize, staged

_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash fingerprint of a UTF-8 text as a signed integer.

    A bit is set if it is set in more than half of the shingle hashes. Text is split on ASCII whitespace, and only A to
    Z are lowercased. Shingles are weighted by frequency. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1),
        "little",
        signed=True,
    )


def near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Two documents are connected if their fingerprints differ in at most `max_distance` bits. Null and empty texts have
    fingerprint 0 and are matched normally. Rows with a null id are matched too, but `component_id` is null only if the
    component has no other id. Duplicate rows each produce an output row, and other columns are ignored.
    """
    fingerprints_df = materialize(_fingerprints(docs_df, shingle_words), "fingerprints")
    groups_df = fingerprints_df.join(
        _component_representatives(fingerprints_df, max_distance).drop(DOC),
        "fingerprint",
    )
    return groups_df.select(
        f"{DOC}.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one unchanged row from each of the `near_duplicate_groups`: the one with the smallest id."""
    leaders_df = _component_representatives(
        _fingerprints(docs_df, shingle_words), max_distance
    )
    return select_row_per_result(
        docs_df, leaders_df.filter(col(DOC) == col("leader")).select(DOC), lambda _: {}
    )


def find_similar_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return (`fingerprint`, `partner`) edges that connect all distinct fingerprints within `max_distance` bits.

    Each fingerprint emits every variant within half the Hamming distance, rounded up, so two similar fingerprints share
    a variant at their midpoint. Because the inputs are distinct, each variant's group is bounded by the size of the
    Hamming ball: 65 for a distance of 2, and 2,081 for 3 or 4. Fingerprints in a group are paired only with the one
    nearest to the variant, which is close to both ends of any pair that has its midpoint there.
    """
    if max_distance < 0:
        raise InvalidInputError("A distance cannot be negative")
    masks_df = fingerprints_df.select(
        "fingerprint",
        explode(_hamming_ball_masks((max_distance + 1) // 2)).alias("flips"),
    )
    # Shuffle the flip mask instead of the fingerprint: it is mostly zero bits, so it compresses far better,
    # and the fingerprint can be recovered from it.
    variants_df = masks_df.select(
        col("fingerprint").bitwiseXOR(col("flips")).alias("variant"), "flips"
    )
    nearest_first = Window.partitionBy("variant").orderBy(bit_count("flips"), "flips")
    nearest_df = variants_df.withColumn(
        "nearest",
        first("flips").over(nearest_first.rowsBetween(Window.unboundedPreceding, 0)),
    )
    pairs_df = nearest_df.filter(col("flips") != col("nearest")).select(
        *(
            col("variant").bitwiseXOR(col(mask_col)).alias(mask_col)
            for mask_col in ("flips", "nearest")
        )
    )
    edges_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("fingerprint"),
        least(*pairs_df.columns).alias("partner"),
    )
    return edges_df.distinct().filter(
        bit_count(col("fingerprint").bitwiseXOR(col("partner"))) <= max_distance
    )


def _hamming_ball_masks(radius: int) -> Column:
    """Return an array literal of all 64-bit masks with at most `radius` bits set."""
    bit_combinations = (
        bits for size in range(radius + 1) for bits in combinations(range(_BITS), size)
    )
    masks = [sum(1 << bit for bit in bits) for bits in bit_combinations]
    return lit(np.array(masks, np.uint64).view(np.int64))


def _fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise InvalidInputError("A shingle has at least one word")
    ship_package(docs_df.sparkSession)

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return docs_df.select(
        document_key().alias(DOC),
        simhash_udf(text_or_empty().cast("binary")).alias("fingerprint"),
    )


def _component_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its lowest-id `doc` and its component's lowest-id document, `leader`."""
    first_doc = min_by(DOC, struct(col(f"{DOC}.doc_id").isNull(), DOC))
    with staged(
        fingerprints_df.groupBy("fingerprint").agg(first_doc.alias(DOC)),
        "distinct-fingerprints",
    ) as distinct_df:
        roots_df = connected_components(
            find_similar_fingerprints(distinct_df, max_distance)
        ).toDF("fingerprint", "root")
        components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        with staged(
            components_df.groupBy("root").agg(first_doc.alias("leader")),
            "component-leaders",
        ) as leaders_df:
            return materialize(
                components_df.join(leaders_df, "root").drop("root"),
                "fingerprint-leaders",
            )
