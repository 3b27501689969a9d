import random

import pytest

from tenura.llm.lines import delete_repeated_runs, strip_repeated_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_clashing_columns,
    random_text,
    find_consecutive_spans,
    same_rows,
)


def brute_force_line_dedup(rows, min_lines, paragraph_words=50):
    """Yield (doc_id, text, removed spans) by tracking every run of lines in a set. Assumes unique IDs."""
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.encode().strip()
        ]
        paragraphs = [
            (index,)
            for index in nonblank_indices
            if len(lines[index].encode().split()) >= paragraph_words
        ]
        for window in sorted(
            {
                *zip(*(nonblank_indices[shift:] for shift in range(min_lines))),
                *paragraphs,
            }
        ):
            run = tuple(lines[index] for index in window)
            if run in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(run)
        yield doc_id, text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), find_consecutive_spans(removed)


@pytest.mark.parametrize("min_lines", [1, 2, 4])
def test_line_dedup_matches_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        "a",
        "b",
        "B",
        "c\r",
        "é",
        "d",
        " two words ",
        "three\twords here",
        "and four words here",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(120)]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                texts[5],
                "\n".join(str(index % 9000) for index in range(20_000)),
            ]
        )
    )
    cleaned = delete_repeated_runs(
        documents(spark, rows), min_lines, paragraph_words=3
    ).collect()
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.removed_runs))) for row in cleaned
    ]
    assert same_rows(actual, brute_force_line_dedup(rows, min_lines, paragraph_words=3))
    assert all(
        row.n_removed_lines == sum(end - start for start, end in row.removed_runs)
        for row in cleaned
    )
    assert preserves_clashing_columns(cleaned)


def test_removes_duplicate_paragraph_but_keeps_shorter_line(spark):
    paragraph = random_text(random.Random(1), 50)
    short_line = random_text(random.Random(2), 49)
    rows = [
        (1, f"{paragraph}\none\n{short_line}"),
        (2, f"two\n{paragraph}\nthree\n{short_line}"),
        (3, paragraph),
    ]
    deduped_df = strip_repeated_runs(documents(spark, rows)).select("doc_id", "text")
    assert same_rows(deduped_df.collect(), [rows[0], (2, f"two\nthree\n{short_line}")])


def test_orders_null_ids_first_keeps_duplicate_rows_and_drops_emptied_documents(spark):
    rows = [
        (None, "a\nb"),
        (1, "a\nb\nown"),
        (2, "c\nd"),
        (2, "c\nd"),
        (3, "c\n\nd\n"),
        (3, "e"),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = strip_repeated_runs(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert same_rows(
        deduped_df.select("doc_id", "text").collect(),
        [rows[0], (1, "own"), *rows[2:4], *rows[5:]],
    )


def test_handles_empty_input(spark):
    assert delete_repeated_runs(documents(spark, [])).collect() == []
