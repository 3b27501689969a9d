from types import SimpleNamespace

from pyspark.sql.functions import udf

from tenura.ml.encoding import with_label
from tenura.ml.importance import permutation_importance
from tenura.schema import ATTRIBUTES
from tests.made_up import make_flat_df, make_record


def test_rescores_only_rows_changed_by_permutation(spark):
    records = [
        make_record(
            customer_id=str(n), tenure=n or None, churn="Yes" if n < 40 else "No"
        )
        for n in range(100)
    ]
    call_count = spark.sparkContext.accumulator(0)

    @udf("double")
    def score_by_tenure(tenure):
        call_count.add(1)
        return 1 / (1 + (tenure or 0))

    model = SimpleNamespace(
        score=lambda df: df.withColumn("score", score_by_tenure("tenure"))
    )
    importances = permutation_importance(
        {"model": model}, with_label(make_flat_df(spark, records))
    ).collect()

    assert {row.attribute for row in importances} == set(ATTRIBUTES)
    assert {
        row.attribute for row in importances if (row.roc_auc, row.auc_drop) != (1, 0)
    } == {"tenure"}
    # Each row is scored once with its original tenure and once with the permuted value, even if either is null.
    assert call_count.value == 2 * len(records)
