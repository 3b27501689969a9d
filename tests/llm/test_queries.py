"""Test the built-in queries and pipeline on the sample tables against SQL, brute force and held-out labels."""

import hashlib
import os
import zlib
from collections import Counter
from functools import partial
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tenura.llm import queries
from tenura.sources.parquet_files import table_path
from tenura.sources.scratch import materialize
from tests.comparison import pairwise_auc, physical_plan
from tests.concurrency import run_cases_concurrently
from tests.llm import test_lines, test_substrings
from tests.llm.corpora import same_rows
from tests.llm.test_simhash import (
    find_connected_components,
    pairs_within_hamming_distance,
    plain_fingerprint,
)


def run_pipeline_stages(spark, data_dir):
    stage_dfs = [queries.read_corpus_table(spark, data_dir)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    return [df.toPandas() for df in stage_dfs]


@pytest.fixture(scope="module")
def result_of(spark, sample_dir, tmp_path_factory):
    empty_dir = str(tmp_path_factory.mktemp("no-documents"))
    for name in ("documents", "benchmark"):
        queries.read_corpus_table(spark, sample_dir, name).limit(0).write.parquet(
            table_path(empty_dir, name)
        )
    jobs = {
        "pipeline": lambda: corpus_pipeline.run(spark, sample_dir),
        "stages": lambda: run_pipeline_stages(spark, sample_dir),
        "empty pipeline": lambda: corpus_pipeline.run(spark, empty_dir),
    }
    query_names = """toxicity_scores language_predictions simhash_groups substring_dedup source_mix line_dedup
        benchmark_contamination nearest_embeddings token_counts""".split()
    jobs |= {
        name: partial(getattr(queries, name), spark, sample_dir) for name in query_names
    }
    futures = run_cases_concurrently(lambda name: jobs[name](), jobs)
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def docs(sample_dir):
    return pd.read_parquet(table_path(sample_dir, "documents"))


def run_sql(sql, data_dir, **tables):
    with duckdb.connect() as connection:
        for name in {"documents", "benchmark", "embeddings"} - tables.keys():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).fetchall()


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "line_dedup", "benchmark_contamination"]
)
def test_query_matches_reference_sql(result_of, sample_dir, name):
    assert same_rows(
        result_of(name).collect(),
        run_sql(getattr(queries, f"{name.upper()}_SQL"), sample_dir),
    )
    assert "NestedLoop" not in physical_plan(result_of(name))


def test_detects_held_out_toxic_documents(result_of, sample_dir, docs):
    scores = result_of("toxicity_scores").toPandas()
    assert sorted(scores.doc_id) == sorted(docs.doc_id)
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(table_path(sample_dir, "labels"))
    )
    assert pairwise_auc(held_out.toxic, held_out.score) > 0.9
    assert (held_out.predicted == held_out.toxic).mean() > 0.95


def test_language_predictions_match_held_out_labels(result_of, docs):
    predictions = (
        result_of("language_predictions").toPandas().merge(docs, validate="one_to_one")
    )
    assert len(predictions) == len(docs) and predictions.score.between(0, 1).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97


def test_token_counts_match_reference_tokenizer(result_of, docs):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    counts = (
        len(tokenizer.encode(text, add_special_tokens=False)) for text in docs.text
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 2048)
        for doc_id, text, n in zip(docs.doc_id, docs.text, counts)
    ]
    assert same_rows(result_of("token_counts").collect(), expected)


def test_substring_digests_match_brute_force(result_of, docs):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in test_substrings.brute_force_substring_dedup(
            zip(docs.doc_id, docs.text), 50
        )
    ]
    assert same_rows(result_of("substring_dedup").collect(), expected)


def simhash_groups(docs):
    fingerprints = dict(zip(docs.doc_id, map(plain_fingerprint, docs.text)))
    components = find_connected_components(
        fingerprints.values(),
        pairs_within_hamming_distance(set(fingerprints.values()), 2),
    )
    min_doc_ids = {
        components[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    return [
        (doc_id, f"{fp:016x}", min_doc_ids[components[fp]])
        for doc_id, fp in fingerprints.items()
    ]


def test_simhash_groups_match_brute_force(result_of, docs):
    assert same_rows(result_of("simhash_groups").collect(), simhash_groups(docs))


def test_source_mix_is_within_one_document_of_each_target(result_of):
    for _, source_rows in result_of("source_mix").toPandas().groupby("source"):
        assert (
            abs(source_rows.taken.sum() - source_rows.target.iloc[0])
            <= source_rows["size"].max()
        )


def test_each_stage_processes_previous_stage_output(result_of, sample_dir):
    raw, lang_filtered, line_deduped, doc_deduped, decontaminated, mixed = result_of(
        "stages"
    )
    assert all(
        df.dtypes.equals(raw.dtypes)
        for df in (lang_filtered, line_deduped, doc_deduped, decontaminated)
    )
    assert len(lang_filtered) >= 0.99 * len(raw)
    rewritten = test_lines.brute_force_line_dedup(
        zip(lang_filtered.doc_id, lang_filtered.text), 2
    )
    expected = [
        (doc_id, text, len(text)) for doc_id, text, _ in rewritten if text.strip()
    ]
    assert same_rows(
        zip(line_deduped.doc_id, line_deduped.text, line_deduped.n_chars), expected
    )
    assert sorted(doc_deduped.doc_id) == sorted(
        {component for *_, component in simhash_groups(line_deduped)}
    )
    flags = run_sql(
        queries.BENCHMARK_CONTAMINATION_SQL, sample_dir, documents=doc_deduped
    )
    assert sorted(decontaminated.doc_id) == sorted(
        doc_id for doc_id, *_, contaminated in flags if not contaminated
    )
    assert set(mixed.doc_id) < set(decontaminated.doc_id) and max(
        Counter(mixed.doc_id).values()
    ) in (2, 3)

    columns = ["position", "doc_id", "epoch"]
    assert same_rows(
        result_of("pipeline").select(columns).collect(),
        mixed[columns].to_numpy().tolist(),
    )


def test_pipeline_handles_empty_corpus(result_of):
    assert result_of("empty pipeline").collect() == []
