"""Build a training mix from raw documents: identify languages, deduplicate, decontaminate and mix.

Each stage consumes the previous stage's output, which is checkpointed as Parquet under `spark.checkpoint.dir`,
so losing an executor recomputes at most part of one stage.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tenura.llm import decontamination, language, lines, mixing, simhash
from tenura.llm.documents import held_out
from tenura.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from tenura.sources.scratch import materialize, staged


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or whose top language probability is below 0.5."""
    return language.filter_by_language_score(
        docs, language.train_language_model(docs.filter(~held_out())), min_score=0.5
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines and paragraphs (keeping the first), drop blank documents and recompute `n_chars`."""
    return lines.strip_repeated_runs(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance at most 2) and keep the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training stream: one row per document occurrence, with its `epoch` and `position`."""
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    ).stream(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. Each staging table is deleted once the next one is written."""
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    with ExitStack() as staged_tables:
        for name, stage in filter_stages:
            with staged_tables.pop_all():
                docs = staged_tables.enter_context(
                    staged(stage(spark, docs, sf_dir), name)
                )
        return materialize(last_stage(spark, docs, sf_dir), last_name)
