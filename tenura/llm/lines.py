"""Corpus-wide deduplication of runs of lines using winnowing. No Python runs on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    lit,
    regexp_count,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tenura.errors import InvalidInputError
from tenura.llm.arrays import (
    between,
    covered_positions,
    indices,
    let,
    merge_spans,
    empty_spans,
    span,
    total_length,
    winnow,
)
from tenura.llm.documents import DOC, attach_results, document_key, unique_column_name
from tenura.sources.scratch import materialize, staged

PARAGRAPH_WORDS = 50


def delete_repeated_runs(
    docs: DataFrame, min_lines: int = 2, paragraph_words: int = PARAGRAPH_WORDS
) -> DataFrame:
    """Remove duplicate runs of at least `min_lines` lines, keeping the first occurrence by id and then line number.

    A line with at least `paragraph_words` words counts as a run by itself. Duplicate paragraphs are therefore always
    removed, while a common heading or greeting surrounded by unique lines is kept.

    Returns every row of `docs` with `text` rewritten and these columns added or replaced:
    `removed_runs` (zero-based, end-exclusive spans of line numbers), `n_lines` and `n_removed_lines`.

    Lines are split on line feeds and compared by a 64-bit hash of all their bytes. Blank lines neither count towards a
    run nor break it, and are removed only inside a removed span. Duplicates are detected in a single pass over the
    original input. A null text stays null and has no lines. Null ids sort first. Rows with the same id and text are
    treated as one document and get the same result.
    """
    return attach_results(
        docs, find_repeated_runs(docs, min_lines, paragraph_words), _line_dedup_columns
    )


def strip_repeated_runs(
    docs: DataFrame, min_lines: int = 2, paragraph_words: int = PARAGRAPH_WORDS
) -> DataFrame:
    """Like `delete_repeated_runs`, but keep only the input columns and drop documents that become blank."""
    changed_col = unique_column_name(docs, "changed")
    runs = find_repeated_runs(docs, min_lines, paragraph_words)
    cleaned = attach_results(
        docs,
        runs,
        lambda result: {
            "text": _line_dedup_columns(result)["text"],
            changed_col: result.isNotNull(),
        },
    )
    return cleaned.filter(~col(changed_col) | col("text").rlike(r"\S")).drop(
        changed_col
    )


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 2, paragraph_words: int = PARAGRAPH_WORDS
) -> DataFrame:
    """Return `doc` and the `runs` of lines to remove for each document that contains duplicate runs.

    The minimum of each window of `min_lines` line hashes is selected as a fingerprint, so every sufficiently long
    duplicate shares one with its first occurrence. Each paragraph also forms its own window. Every occurrence of a
    repeated fingerprint is expanded into all windows of `min_lines` lines that contain it, and each window is joined to
    its earliest occurrence. Overlapping matches are then merged into maximal runs. A footer on a third of all pages
    therefore costs one row per page rather than one per pair of pages.
    """
    if min_lines < 1 or paragraph_words < 1:
        raise InvalidInputError(
            "A run has at least one line, and a paragraph at least one word"
        )
    fingerprints = let(
        _hashed_lines(paragraph_words), lambda lines: _fingerprints(lines, min_lines)
    )
    with staged(
        docs.select(document_key().alias(DOC), inline(fingerprints)),
        "line-fingerprints",
    ) as positions:
        counts = positions.groupBy("fingerprint").count()
        with staged(
            counts.filter(col("count") > 1).select("fingerprint"), "recurring-lines"
        ) as duplicates:
            windows = positions.join(duplicates, "fingerprint").select(
                DOC, inline(_candidate_windows(min_lines))
            )
            with staged(windows, "line-matches") as matches:
                return _later_matches(matches)


def _hashed_lines(paragraph_words: int) -> Column:
    """Return the line `number`, `hash` and `paragraph` flag of each non-blank line."""

    def hash_line(line: Column, index: Column) -> Column:
        is_paragraph = (regexp_count(line, lit(r"\S+")) >= paragraph_words).alias(
            "paragraph"
        )
        return when(
            line.rlike(r"\S"),
            struct(index.alias("number"), xxhash64(line).alias("hash"), is_paragraph),
        )

    return array_compact(transform(split("text", "\n"), hash_line))


def _fingerprints(lines: Column, window_size: int) -> Column:
    """Select fingerprints by winnowing, each with the context lines (`around`) that a match may cover."""

    def build_fingerprint(position: Column) -> Column:
        context = between(lines, position - window_size + 1, position + window_size)
        return struct(
            lines[position]["hash"].alias("fingerprint"), context.alias("around")
        )

    # Paragraphs are always selected, so rank them lowest to reuse them as the fingerprint of any enclosing window.
    def rank(line: Column) -> Column:
        return shiftrightunsigned(line["hash"], 1) * when(
            line["paragraph"], -1
        ).otherwise(1)

    paragraphs = F.filter(
        indices(size(lines)), lambda position: lines[position]["paragraph"]
    )
    return transform(
        array_union(winnow(transform(lines, rank), window_size), paragraphs),
        build_fingerprint,
    )


def _candidate_windows(window_size: int) -> Column:
    """Return the `hashes` and `lines` span of each window containing a fingerprint, including standalone paragraphs."""
    context = col("around")

    def build_window(start: Column, count: int) -> Column:
        line_span = span(
            context[start]["number"], context[start + count - 1]["number"] + 1
        )
        return struct(
            F.slice(context["hash"], start + 1, count).alias("hashes"),
            line_span.alias("lines"),
        )

    def is_paragraph_fingerprint(index: Column) -> Column:
        return context[index]["paragraph"] & (
            context[index]["hash"] == col("fingerprint")
        )

    return concat(
        transform(
            indices(size(context) - window_size + 1),
            lambda start: build_window(start, window_size),
        ),
        transform(
            F.filter(indices(size(context)), is_paragraph_fingerprint),
            lambda index: build_window(index, 1),
        ),
    )


def _later_matches(matches: DataFrame) -> DataFrame:
    position = struct(DOC, "lines")
    bounds = matches.groupBy("hashes").agg(
        F.min(position).alias("earliest"), F.max(position).alias("latest")
    )
    with staged(
        bounds.filter(col("earliest") < col("latest")).drop("latest"), "first-runs"
    ) as first_occurrences:
        repeats = matches.join(first_occurrences, "hashes").filter(
            position > col("earliest")
        )
        return materialize(
            repeats.groupBy(DOC).agg(merge_spans(collect_set("lines")).alias("runs")),
            "repeated-runs",
        )


def _line_dedup_columns(result: Column) -> dict[str, Column]:
    runs = coalesce(result["runs"], empty_spans())
    lines = split("text", "\n")

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_indices = array_except(
            indices(size(all_lines)), covered_positions(runs)
        )
        return array_join(
            transform(remaining_indices, lambda index: all_lines[index]), "\n"
        )

    return {
        "text": when(result.isNull(), col("text")).otherwise(
            let(lines, join_remaining_lines)
        ),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_removed_lines": total_length(runs),
        "removed_runs": runs,
    }
