"""Mix sources to target weights using weighted fair queueing. No Python runs on the executors.

Each source queues its documents in a shuffled order for each epoch. A document's virtual finish time is its source's
cumulative token count, including that document, divided by the source's target. Sorting all queues by finish time
gives a stream that maintains the target proportions throughout, and the mix is that stream truncated to the budget.
All running totals are computed over slices of bounded size, so even a very large source is not sorted in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    try_divide,
    xxhash64,
)

from tenura.errors import InvalidInputError
from tenura.llm.arrays import indices
from tenura.llm.documents import DOC, document_key, select_row_per_result, text_or_empty
from tenura.operators.ordering import with_running_totals
from tenura.sources.scratch import materialize


@dataclass(frozen=True)
class Mix:
    """A data mixing plan, stored as three narrow tables."""

    documents: DataFrame  # doc, source, size
    targets: DataFrame  # source, source_size, target
    schedule: DataFrame  # doc, size, epoch (zero-based), position (one-based): one row per use of a document

    def usage(self) -> DataFrame:
        """Return per-document usage: `doc_id`, `size`, `source_size`, `target`, tokens `taken`, `copies`, `source`."""
        totals = self.schedule.groupBy(DOC).agg(
            F.sum("size").alias("taken"), count("*").alias("copies")
        )
        documents = _with_source_columns(self.documents, self.targets).join(
            totals, DOC, "left"
        )
        counts = (coalesce(name, lit(0)).alias(name) for name in ("taken", "copies"))
        return documents.select(
            f"{DOC}.doc_id", "size", "source_size", "target", *counts, "source"
        )

    def stream(self, docs: DataFrame) -> DataFrame:
        """Return scheduled `docs` in training order, one row per use, adding or replacing `epoch` and `position`."""

        def to_columns(entry: Column) -> dict[str, Column]:
            return {"epoch": entry["epoch"], "position": entry["position"]}

        return select_row_per_result(
            docs, self.schedule, to_columns, col("source").asc_nulls_last()
        ).orderBy("position")


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Returns 0 for a null text."""
    return regexp_count(text_or_empty(), lit(r"\S+"))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_running_totals(
        sources, [], [col("source").asc_nulls_last()], {"number": lit(1)}
    )
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", lit([float(weight) for weight in cycle])[cycle_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 42,
) -> Mix:
    """Plan a mix that allocates `budget` tokens across sources by weight. The default budget is the total in `docs`.

    `docs` has `doc_id`, `text` and `source`; `weights` has `source` and `weight`. `size` is a document's token count
    and defaults to its word count. Each source's target is capped at `max_epochs` times its size, and the excess is
    redistributed by weight. Documents are never split, so each source ends within one document of its target, and the
    budget is never exceeded. The plan is deterministic for the given rows and seed.

    Null sources and null ids are treated as ordinary values. A source without a positive weight gets no tokens, and
    one listed more than once uses its largest weight. Documents with no tokens or a null size are never scheduled.
    Rows with the same id and text are treated as one document, assigned to whichever of their sources sorts first.
    """
    if max_epochs < 1 or (budget is not None and budget < 0):
        raise InvalidInputError(
            "A mix needs at least one epoch and a budget that is not negative"
        )
    token_count = greatest(
        (word_count() if size is None else size).cast("long"), lit(0)
    )
    doc_sizes = docs.select(
        document_key().alias(DOC), "source", token_count.alias("size")
    )
    documents = materialize(
        doc_sizes.groupBy(DOC).agg(
            F.min("source").alias("source"), F.max("size").alias("size")
        ),
        "mix-documents",
    )
    source_sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    max_weights = valid_weights.groupBy("source").agg(F.max("weight").alias("weight"))
    sources = materialize(
        _with_source_columns(source_sizes, max_weights), "mix-sources"
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = _allocate_token_targets(sources, budget, max_epochs)
    return Mix(documents, targets, _build_schedule(documents, targets, budget, seed))


def _with_source_columns(df: DataFrame, per_source: DataFrame) -> DataFrame:
    renamed = per_source.withColumnRenamed("source", "listed_source")
    return df.join(
        renamed, col("source").eqNullSafe(col("listed_source")), "left"
    ).drop("listed_source")


def _allocate_token_targets(
    sources: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets the same tokens per unit of weight, up to its cap.

    Sources saturate in order of cap / weight. Assuming that exactly the sources before a given one are saturated never
    overestimates the water level and is exact for one source, so the level is the maximum of these estimates.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight").cast("double")
    # Accumulate in reverse order to get the unsaturated weight without subtracting rounded floating-point sums.
    order = [(cap / weight).desc(), "source"]
    cumulative = with_running_totals(
        sources.filter(weight.isNotNull()), [], order, {"open": cap, "sharing": weight}
    )
    remaining_budget = lit(budget) - (col("open_total") - col("open"))
    level = cumulative.agg(F.max(remaining_budget / col("sharing"))).first()[0] or 0.0
    target = least(cap.cast("double"), coalesce(weight, lit(0.0)) * level)
    return sources.select("source", "source_size", target.alias("target"))


def _build_schedule(
    documents: DataFrame, targets: DataFrame, budget: int, seed: int
) -> DataFrame:
    size = col("size")
    epochs = ceil(try_divide("target", "source_size")).cast("int")
    copies = _with_source_columns(documents.filter(size > 0), targets).withColumn(
        "epoch", explode(indices(epochs))
    )
    sort_key = xxhash64(lit(seed), "epoch", DOC).alias("draw")
    shuffled = copies.select(DOC, "source", "size", "target", "epoch", sort_key)
    queues = with_running_totals(
        shuffled, ["source"], ["epoch", "draw", DOC], {"queued": size}
    )
    finish_times = queues.filter(col("queued") - size < col("target")).select(
        DOC, "size", "epoch", (col("queued") / col("target")).alias("finish_time")
    )
    schedule = with_running_totals(
        finish_times,
        [],
        ["finish_time", DOC, "epoch"],
        {"served": size, "position": lit(1)},
    )
    return schedule.filter(col("served") <= budget).select(
        DOC, "size", "epoch", "position"
    )
