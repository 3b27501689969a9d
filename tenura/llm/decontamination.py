"""Finding benchmark passages in training documents by winnowing. No Python runs on the executors.

Both sides hash every run of `gram` words and keep the minimum of each sliding window as a fingerprint, so a passage of
`window` words that they share gives both the same fingerprint at the same place. Fingerprints carry the few words
around them, and each hit is extended to both sides on those words, which makes the result exact whatever the hashes do.
Only those fingerprints of the corpus that pass a Bloom filter of the benchmark's reach the join.
"""

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    reverse,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tenura.errors import InvalidInputError
from tenura.llm.arrays import (
    between,
    indices,
    let,
    merge_spans,
    empty_spans,
    span,
    total_length,
)
from tenura.llm.documents import DOC, attach_results, document_key, text_or_empty
from tenura.llm.sieve import sieve, exclude_documents
from tenura.sources.scratch import materialize, staged

# A word is a run of ASCII letters, digits and characters beyond ASCII. Listed one by one, the separators are matched
# by a table lookup, which ranges are not.
_SEPARATORS = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_PIECE_WORDS = 256


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Mark the words of each document that lie in `window` consecutive words of a benchmark item.

    `benchmark` has `item_id` and `text`. An item of fewer words must occur whole; one without words matches nothing.
    Case is ignored for A to Z, and ASCII punctuation separates words.

    Returns every row of `docs` with these columns in place of any of the same names: `n_words`, `n_hit`, `hit_spans`
    (maximal spans of word positions from 0, end excluded), `item_ids` (distinct and sorted) and `contaminated`.
    A null text has no words. Null and repeated document ids are treated like any other. An item with a null id marks
    words but is not listed, and repeated items are listed once.
    """
    no_items = array().cast(
        f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    )

    def columns(result: Column) -> dict[str, Column]:
        spans = coalesce(result["spans"], empty_spans())
        return {
            "n_hit": total_length(spans),
            "hit_spans": spans,
            "item_ids": coalesce(result["item_ids"], no_items),
            "contaminated": result.isNotNull(),
        }

    counted = docs.withColumn("n_words", size(_words(text_or_empty())).cast("long"))
    return attach_results(
        counted, benchmark_overlaps(docs, benchmark, window, gram), columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """The rows of `docs`, unchanged, in which `mark_contamination` finds nothing."""
    return exclude_documents(docs, benchmark_overlaps(docs, benchmark, window, gram))


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """`doc`, its `spans` of benchmark words and their `item_ids`, for the documents that have any."""
    if not 1 <= gram <= window:
        raise InvalidInputError(
            "A gram has at least one word, and no more than the window"
        )
    with staged(
        _item_fingerprints(benchmark, window, gram), "benchmark-fingerprints"
    ) as items:
        # One row for each power of two up to `gram`, and one for `window`.
        guarantees = sorted(
            length for (length,) in items.select("guarantee").distinct().collect()
        )
        selected = fingerprints(
            docs.select(document_key().alias(DOC), "text"),
            guarantees or [window],
            gram,
            window,
        )
        candidates = sieve(selected, items, "fingerprint").suspects.join(
            items, ["fingerprint", "guarantee"]
        )
        return materialize(_extend_matches(candidates), "benchmark-overlaps")


def fingerprints(
    texts: DataFrame, guarantees: Sequence[int], gram: int, reach: int
) -> DataFrame:
    """Winnow each `text` once per `guarantee`, so that every run of that many words holds a `fingerprint`.

    A row has the text's other columns, the word `position`, the words `before` it, nearest first, and `reach` words
    from it `onward`. Windows are rows too, as generated code is several times faster than functions over arrays.
    """
    keep = [name for name in texts.columns if name != "text"]
    windows = (
        texts.select(
            *keep,
            inline(
                let(
                    _lower_case_words(), lambda words: _overlapping_chunks(words, reach)
                )
            ),
        )
        .withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn("start", explode(sequence("first", "last")))
        .withColumns(
            {
                f"word{n}": get("hashes", col("start") + n - 1)
                for n in range(max(guarantees) + 1)
            }
        )
    )
    for guarantee in guarantees:
        windows = _with_winnowed_grams(windows, guarantee, min(gram, guarantee))
    words, place = col("words"), col("place")
    selections = concat(*(f"selection{guarantee}" for guarantee in guarantees))
    return windows.select(*keep, "origin", "words", inline(selections)).select(
        *keep,
        "guarantee",
        "fingerprint",
        (col("origin") + place).alias("position"),
        reverse(between(words, place - reach + 1, place)).alias("before"),
        between(words, place, place + reach).alias("onward"),
    )


def _words(text: Column) -> Column:
    return array_remove(split(text, _SEPARATORS), "")


def _lower_case_words() -> Column:
    return _words(
        translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    )


def _overlapping_chunks(words: Column, margin: int) -> Column:
    """Overlapping pieces of bounded size: `words` from `origin` on, in which windows start from `first` to `last`."""

    def piece(number: Column) -> Column:
        start = number * _PIECE_WORDS
        origin = greatest(start - margin, lit(0))
        end = least(start + _PIECE_WORDS, size(words))
        bounds = (
            origin.alias("origin"),
            (start - origin).alias("first"),
            (end - origin - 1).alias("last"),
        )
        # The last window may select a gram at its far end, and that gram needs a margin of its own.
        return struct(*bounds, between(words, origin, end + 2 * margin).alias("words"))

    return transform(indices(ceil(size(words) / _PIECE_WORDS).cast("int")), piece)


def _with_winnowed_grams(windows: DataFrame, guarantee: int, length: int) -> DataFrame:
    """Add an array with the window's leftmost smallest gram, or an empty one if the window before has selected it."""

    def gram_hash(first: int) -> Column:
        shifted = (shiftleft(f"word{first + place}", place) for place in range(length))
        return reduce(lambda left, right: left.bitwiseXOR(right), shifted)

    names = [f"gram{first}" for first in range(guarantee - length + 2)]
    (left_behind, *grams), smallest, offset = (
        map(col, names),
        col("smallest"),
        col("offset"),
    )
    is_new = grams[-1].isNotNull() & (
        left_behind.isNull() | (left_behind <= smallest) | (offset == len(grams) - 1)
    )
    place = (col("start") + offset).alias("place")
    selection = array(
        struct(lit(guarantee).alias("guarantee"), smallest.alias("fingerprint"), place)
    )
    return (
        windows.withColumns(
            {name: gram_hash(first) for first, name in enumerate(names)}
        )
        .withColumn("smallest", least(grams[0], *grams))
        .withColumn(
            "offset",
            coalesce(
                *(when(gram == smallest, number) for number, gram in enumerate(grams))
            ),
        )
        .withColumn(f"selection{guarantee}", when(is_new, selection).otherwise(array()))
    )


def _item_fingerprints(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """The items' fingerprints in context, with the number of words that a match has `needed`.

    An item too short to fill a window is found through its opening words. Each number of such words costs the corpus
    another fingerprint per word, so only powers of two are used.
    """
    needed, guarantee = col("needed"), lit(None)
    for opening in (1 << bit for bit in range(gram.bit_length())):
        guarantee = when(needed >= opening, opening).otherwise(guarantee)
    guarantee = when(needed == window, window).otherwise(guarantee)
    items = benchmark.select(
        "item_id",
        least(size(_words(text_or_empty())), lit(window)).alias("needed"),
        "text",
    )
    guarantees = sorted(
        length for (length,) in items.select(guarantee).distinct().collect() if length
    )
    return (
        fingerprints(items.distinct(), guarantees or [window], gram, window)
        .filter(
            (col("guarantee") == guarantee)
            & ((needed == window) | (col("position") == 0))
        )
        .drop("position")
        .withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
    )


def _extend_matches(candidates: DataFrame) -> DataFrame:
    def agreeing(side: str) -> Column:
        same = zip_with(
            side, f"item_{side}", lambda ours, theirs: ours.eqNullSafe(theirs)
        )
        return (array_position(array_append(same, False), False) - 1).cast("int")

    match = span(
        col("position") - agreeing("before"), col("position") + agreeing("onward")
    )
    matches = candidates.select(DOC, "item_id", "needed", match.alias("match"))
    long_enough = matches.filter(col("match.end") - col("match.start") >= col("needed"))
    return long_enough.groupBy(DOC).agg(
        merge_spans(collect_set("match")).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
