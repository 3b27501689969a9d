"""Predefined queries that apply each operator to a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tenura.errors import MissingInputError
from tenura.llm import (
    decontamination,
    language,
    lines,
    mixing,
    neighbours,
    simhash,
    substrings,
    tokens,
    toxicity,
)
from tenura.llm.documents import held_out, text_or_empty
from tenura.sources.parquet_files import read_parquet, table_path

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_LIMIT = 2048
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return read_parquet(spark, table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the labels of the 20% holdout."""
    docs = read_corpus_table(spark, data_dir)
    model = toxicity.train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )
    score = col("toxicity")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability with a model trained without the 20% holdout."""
    docs = read_corpus_table(spark, data_dir)
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by inner product, after quantizing to steps of 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", neighbours.quantize(col("embedding"), 1024).alias("vector")
    )
    return neighbours.top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id WHERE asking.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings also found under a smaller id; return removal counts and a hash of the remainder."""
    return substrings.remove_repeated_substrings(
        read_corpus_table(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the 2,048-token context limit.

    The tokenizer is loaded from `tokenizer_dir`, falling back to the local directory in the TOKENIZER_DIR env var.
    """
    if tokenizer_dir is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingInputError(
                f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
            )
        tokenizer_dir = "file://" + os.path.abspath(os.environ["TOKENIZER_DIR"])
    counts = tokens.count_tokens(
        read_corpus_table(spark, data_dir), f"{tokenizer_dir}/{TOKENIZER_FILE}"
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and duplicate lines of 50+ words; return the cleaned text and removal counts."""
    cleaned = lines.delete_repeated_runs(read_corpus_table(spark, data_dir))
    n_runs = size("removed_runs").cast("long").alias("n_runs")
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines", n_runs)


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
pairs AS (
    SELECT *, lead(line) OVER down AS next_line, lead(line_no) OVER down AS next_no
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') WINDOW down AS (PARTITION BY doc_id ORDER BY line_no)),
stretches AS (
    SELECT doc_id, line_no, next_no AS last_no, [line, next_line] AS content FROM pairs WHERE next_no IS NOT NULL
    UNION ALL
    SELECT doc_id, line_no, line_no, [line] FROM lines WHERE len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) >= 50),
later AS (FROM stretches QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, line_no) > 1),
removed AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY doc_id ORDER BY line_no) AS run
    FROM (SELECT DISTINCT doc_id, unnest(range(line_no, last_no + 1)) AS line_no FROM later))
SELECT doc_id,
       if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (run IS NULL), ''), NULL) AS text,
       count(line) AS n_lines, count(run) AS n_removed_lines, count(DISTINCT run) AS n_runs
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, line_no) GROUP BY doc_id"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and the smallest id linked transitively by up to 2-bit flips."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    ).usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-gram matches with benchmark items, and summarize the matched items."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.mark_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"""
BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL}, least(len(words), 10) AS width FROM benchmark WHERE width > 0),
texts AS (SELECT doc_id, {_WORDS_SQL} FROM documents),
windows AS (
    SELECT item_id, unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS run FROM items),
runs AS (
    SELECT doc_id, unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS run,
           unnest(range(1, len(words) - width + 2)) AS place
    FROM texts, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS word_no FROM runs JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""
