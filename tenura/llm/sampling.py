"""Bounded, deterministic stratified sampling, used only to train small models.

The sample budget is split equally among the labels, limited to the MAX_LABELS most frequent. Rows are selected by a
hash of `doc_id`, so a sample does not depend on partitioning or row order.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    xxhash64,
)

from tenura.sources.small_tables import create_small_df

MAX_LABELS = 1000
_DRAW_RANGE = 1 << 53


def sample_labels(labels_df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most `max_rows` rows from a DataFrame of `doc_id` and non-null `label`."""
    sampled_df = _stratified_sample(
        labels_df, lit(max_rows) / count("*"), max_rows, seed
    )
    return create_small_df(
        labels_df.sparkSession, sampled_df.collect(), sampled_df.schema
    )


def balanced_sample(
    examples_df: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample at most `max_rows` rows of `doc_id`, `text` and `label`, with at most `max_bytes` of text in expectation.

    Rows with a null label or text are excluded.
    """
    total_bytes = greatest(F.sum(octet_length("text")), lit(1))
    budget_fraction = least(lit(max_rows) / count("*"), lit(max_bytes) / total_bytes)
    return _stratified_sample(
        examples_df.dropna(subset=["label", "text"]), budget_fraction, max_rows, seed
    ).toArrow()


def _stratified_sample(
    df: DataFrame, budget_fraction: Column, max_rows: int, seed: int
) -> DataFrame:
    """Sample `df`, giving each label an equal share of the budget.

    `budget_fraction` is an aggregate expression for the fraction of a label's rows that would fit in the entire budget.
    """
    label_stats_df = df.groupBy("label").agg(
        budget_fraction.alias("rate"), count("*").alias("rows")
    )
    rates = {
        row.label: row.rate
        for row in label_stats_df.orderBy(desc("rows"), "label").take(MAX_LABELS)
    }
    if not rates:
        return df.limit(0)
    rate = map_from_arrays(lit(list(rates)), lit(list(rates.values())))[
        col("label")
    ] / len(rates)
    sample_key = (
        pmod(xxhash64(lit(seed), "doc_id"), lit(_DRAW_RANGE)) / _DRAW_RANGE / rate
    )
    sampled_df = df.withColumn("draw", sample_key).filter(col("draw") < 1)
    return sampled_df.orderBy("draw", *df.columns).limit(max_rows).drop("draw")
