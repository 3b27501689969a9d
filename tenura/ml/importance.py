"""Model-agnostic permutation importance of each attribute.

Coefficients split one attribute's effect among the features derived from it, and impurity importance favours
high-cardinality columns. Here an attribute is replaced with another row's value before the features are derived, and
its importance is the resulting drop in ROC AUC.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from tenura.ml.models import ChurnModel, score_by_model, with_scores
from tenura.ml.splitting import DRAW, SEED, with_random_draws
from tenura.operators.features import with_features
from tenura.operators.ordering import materialize_range_buckets, with_lag_and_lead
from tenura.operators.roc import roc_auc
from tenura.schema import ADD_ONS, ATTRIBUTES, KEY, LABEL, MODEL, SCORE
from tenura.session import map_concurrently
from tenura.sources.scratch import materialize, staged

# An option is permuted only among subscribers with the same service, as it is meaningless without that service.
_DEPENDENT_ATTRIBUTES = {
    "internet_service": ADD_ONS,
    "phone_service": ("multiple_lines",),
}


def permutation_importance(
    models: Mapping[str, ChurnModel], holdout_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return the ROC AUC and `auc_drop` per model and attribute after permuting that attribute in the labelled rows.

    Rows are sorted in a seeded random order, and each takes its replacement value from an adjacent row. A row whose
    value is unchanged keeps its original score, so only changed rows are rescored.
    """
    # A null attribute marks the unpermuted baseline.
    independent = [
        None,
        *(
            name
            for name in ATTRIBUTES
            if not any(name in options for options in _DEPENDENT_ATTRIBUTES.values())
        ),
    ]
    randomized_df = with_random_draws(
        holdout_df.select(KEY, LABEL, *ATTRIBUTES), seed + 1
    )
    baseline_df = with_scores(models, with_features(randomized_df)).select(
        DRAW, LABEL, *ATTRIBUTES, *models
    )
    with staged(baseline_df, "shuffled") as staged_df:
        specs = [
            ([], independent),
            *(
                ([service], list(options))
                for service, options in _DEPENDENT_ATTRIBUTES.items()
            ),
        ]
        permuted_dfs = map_concurrently(
            holdout_df.sparkSession,
            lambda spec: _permute_attributes(staged_df, *spec),
            specs,
        )
    attribute = col("attribute")
    variants_df = reduce(DataFrame.unionByName, permuted_dfs)
    id_cols = ["attribute", LABEL]
    is_changed = col("is_changed")
    rescored_df = score_by_model(
        models, with_features(variants_df.filter(is_changed).drop(*models)), id_cols
    )
    scored_df = rescored_df.unionByName(
        variants_df.filter(~is_changed).unpivot(id_cols, list(models), MODEL, SCORE)
    )

    baseline_auc = F.max(when(attribute.isNull(), col("roc_auc"))).over(
        Window.partitionBy(MODEL)
    )
    auc_df = roc_auc(scored_df, [MODEL, "attribute"]).withColumn(
        "auc_drop", baseline_auc - col("roc_auc")
    )
    return auc_df.filter(attribute.isNotNull()).select(
        MODEL, "attribute", "roc_auc", "auc_drop"
    )


def _permute_attributes(
    df: DataFrame, group_cols: list[str], attributes: list[str | None]
) -> DataFrame:
    """Emit each row once per attribute, taking that attribute from an adjacent row with the same `group_cols`."""
    paired_df = with_lag_and_lead(
        materialize_range_buckets(df, group_cols, [DRAW]),
        group_cols,
        [DRAW],
        list(filter(None, attributes)),
    )
    donor = coalesce("next", "previous", struct(*filter(None, attributes))).alias(
        "stranger"
    )
    paired_df = materialize(paired_df.select(*df.drop(DRAW).columns, donor), "pairs")
    replacements = {
        name: when(col("attribute") == name, col("stranger")[name]).otherwise(col(name))
        for name in filter(None, attributes)
    }
    is_changed = reduce(
        operator.or_,
        (~value.eqNullSafe(col(name)) for name, value in replacements.items()),
    )
    variants_df = paired_df.withColumn(
        "attribute", explode(lit(attributes))
    ).withColumn("is_changed", is_changed)
    return variants_df.withColumns(replacements).drop("stranger")
