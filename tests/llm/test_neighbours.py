import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tenura.errors import InvalidInputError
from tenura.llm import neighbours
from tenura.llm.neighbours import SearchSettings, quantize, top_k
from tenura.sources.small_tables import create_small_df
from tests.llm.corpora import same_rows, with_clashing_columns


def brute_force_knn(queries, candidates, k):
    def filter_valid(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    for query_id, query in filter_valid(queries):
        scores = [
            (sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in filter_valid(candidates)
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k], start=1
        ):
            yield query_id, rank, vec_id, score


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "vec_id long, vector array<long>").repartition(3)
    )


def test_top_k_matches_brute_force_with_ties_duplicates_edge_cases_and_small_blocks(
    spark,
):
    vectors = (
        np.random.default_rng(0).integers(-3, 4, (200, 4)).tolist()
        + [[2, 2, 2, 2]] * 100
    )
    rows = list(
        enumerate(
            [*vectors, [0, 0, 0, 0], [], [5], [1, 1, 1, 1, 9], None, [1, None, 1, 1]],
            start=-50,
        )
    )
    queries = [*rows[:300:7], *rows[300:], (None, [1])]
    candidates = [*rows, rows[250], (None, [9, 9, 9, 9])]
    matches_df = top_k(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, candidates),
        5,
        SearchSettings(pivots=6, block_components=60),
    )
    assert same_rows(matches_df.collect(), brute_force_knn(queries, candidates, 5))


def test_distant_clusters_are_not_replicated(spark, monkeypatch):
    def route_spy(*args):
        query_blocks, candidate_blocks = original_route(*args)
        candidate_counts.append(candidate_blocks.count())
        return query_blocks, candidate_blocks

    original_route = neighbours._route
    candidate_counts = []
    monkeypatch.setattr(neighbours, "_route", route_spy)
    points = np.repeat(1000 * np.eye(8, dtype=int), 50, axis=0) + np.random.default_rng(
        1
    ).integers(-9, 10, (400, 8))
    rows = list(enumerate(points.tolist()))
    matches_df = top_k(
        make_vectors_df(spark, rows[:20]), make_vectors_df(spark, rows), 3
    )
    assert same_rows(matches_df.collect(), brute_force_knn(rows[:20], rows, 3))
    assert candidate_counts[0] <= 50


def test_scores_are_exact_beyond_double_precision_and_raise_on_overflow(spark):
    rows = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**31, 3])]
    assert same_rows(
        top_k(make_vectors_df(spark, rows), make_vectors_df(spark, rows)).collect(),
        brute_force_knn(rows, rows, 10),
    )
    with pytest.raises(InvalidInputError, match="too large"):
        top_k(make_vectors_df(spark, [(1, [2**40])]), make_vectors_df(spark, rows))


def test_returns_no_matches_without_queries_or_other_candidates(spark):
    single_df = make_vectors_df(spark, [(1, [0, 0])])
    empty_df = make_vectors_df(spark, [])
    assert [
        top_k(*inputs).collect()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [[], [], []]


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.0001], [math.nan], [1.0, math.inf], [None], None, []]
    quantized = (
        create_small_df(spark, zip(rows), "v array<float>")
        .select(quantize(col("v")))
        .collect()
    )
    assert [vector for (vector,) in quantized] == [
        [512, -1],
        None,
        None,
        None,
        None,
        [],
    ]
