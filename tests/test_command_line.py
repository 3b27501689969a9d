"""Test an end-to-end run from CSV files on disk and the CLI commands that operate on its store."""

import shlex
import shutil
from pathlib import Path

import pandas as pd
import pytest

from tenura import cli
from tenura.plans import dashboards, modelling, reporting, runner
from tenura.sources.parquet_files import read_table, table_path
from tenura.sources.store import Store
from tests.comparison import pairwise_auc
from tests.made_up import collect_sorted

SMALL_FOREST_ARGS = ["--trees", "20", "--max-depth", "5"]
CUSTOM_SPLIT_ARGS = ["--test-share", "0.25", "--seed", "7"]


@pytest.fixture(scope="module")
def finished(spark, sample_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files")
    root = str(tmp_path_factory.mktemp("store"))
    lines = pd.read_parquet(table_path(sample_dir, "extract_lines")).sort_values(
        "line_no"
    )
    for name, file_lines in lines.groupby("file_name"):
        (input_dir / name).write_text(
            "\n".join(file_lines.line_text) + "\n", encoding="utf-8"
        )
    settings = [*SMALL_FOREST_ARGS, *CUSTOM_SPLIT_ARGS]
    assert (
        cli.main(
            [
                "run",
                "--input",
                str(input_dir),
                "--store",
                root,
                *settings,
                "--phases",
                "load",
            ],
            spark,
        )
        == 0
    )
    assert cli.main(["resume", "--store", root], spark) == 0
    return Store(spark, root)


@pytest.fixture
def copied(finished, store):
    shutil.copytree(finished.root, store.root)
    return store


def test_completed_run_has_no_pending_phases(spark, finished, capsys):
    assert cli.main(["status", "--store", finished.root], spark) == 0
    assert "Phases to run: none" in capsys.readouterr().out
    assert {row.status for row in finished.read(reporting.REPORT_STATUS).collect()} == {
        "ok"
    }

    manifest_before = finished.manifest()
    assert cli.main(["resume", "--store", finished.root], spark) == 0
    assert finished.manifest() == manifest_before


def test_resume_preserves_run_settings(finished):
    assert modelling.load_model(finished, "random_forest").forest.getNumTrees == 20


def test_export_is_readable_calibrated_and_beats_tenure_baseline(finished):
    part_files = Path(finished.root, "exports", "dashboard_scores").glob("*.csv")
    export = pd.concat(map(pd.read_csv, part_files))
    features = finished.read(modelling.FEATURE_TABLE)
    assert list(export.columns) == [
        *features.columns,
        "churn_probability",
        "predicted_churn",
    ]
    assert len(export) == features.count()

    labels = export.churn == "Yes"
    assert export.churn_probability.mean() == pytest.approx(labels.mean(), abs=0.02)
    assert (
        pairwise_auc(labels, export.churn_probability)
        > pairwise_auc(labels, -export.tenure.fillna(0)) + 0.03
    )


def test_evaluation_matches_metrics_reported_by_training(finished):
    training_metrics = finished.read(modelling.TRAINING_METRICS)
    num_rows = finished.read(modelling.FEATURE_TABLE).count()
    assert {
        (row.train_rows + row.test_rows, row.test_rows)
        for row in training_metrics.collect()
    } == {(num_rows, -(-num_rows // 4))}

    columns = ["model_name", "precision", "recall", "f1", "roc_auc"]
    class_metrics = modelling.evaluate_models(finished)
    assert collect_sorted(
        class_metrics.where("actual = 'Churn'").select(columns)
    ) == collect_sorted(training_metrics.select(columns))
    assert class_metrics.where("predicted_no + predicted_yes = support").count() == 4
    expected_counts = {
        modelling.CONFUSION_MATRIX: 8,
        modelling.CLASSIFICATION_REPORT: 10,
        modelling.TOP_FEATURES: 30,
    }
    assert {
        output: finished.read(output).count() for output in expected_counts
    } == expected_counts


def test_reruns_single_phase_with_new_threshold(spark, copied):
    num_rows = copied.read(modelling.DASHBOARD_SCORES).count()
    assert (
        cli.main(["phase", "export", "--store", copied.root, "--threshold", "0"], spark)
        == 0
    )
    assert collect_sorted(
        copied.read(modelling.DASHBOARD_SCORES).groupBy("predicted_churn").count()
    ) == [("Yes", num_rows)]


def test_scores_extract_without_churn_column(spark, copied, dirty_dir, tmp_path):
    extract = read_table(spark, dirty_dir, "subscriber_extract")
    extract.drop("churn").write.parquet(str(tmp_path / "unlabelled"))
    assert (
        cli.main(
            ["score", "--store", copied.root, "--input", str(tmp_path / "unlabelled")],
            spark,
        )
        == 0
    )
    scores = collect_sorted(copied.read(modelling.EXTRACT_SCORES))
    assert scores == collect_sorted(modelling.score_extract(copied, extract))
    assert len(scores) == extract.count()
    assert {unseen_count for _, unseen_count, _, _ in scores} == {0, 1, 2}


def test_models_require_retraining_after_merge(spark, copied, dirty_dir, caplog):
    assert (
        cli.main(
            [
                "merge",
                "--store",
                copied.root,
                "--input",
                table_path(dirty_dir, "subscriber_feed"),
            ],
            spark,
        )
        == 0
    )
    assert runner.pending_phases(copied) == [
        "reports",
        "significance",
        "train",
        "evaluate",
        "export",
    ]
    assert cli.main(["phase", "evaluate", "--store", copied.root], spark) == 1
    assert "run 'train' first" in caplog.text


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (
            "sql --store {store} 'SELECT count(*) AS checks FROM quality_audit'",
            "|     4|",
        ),
        ("query churn_by_cohort --input {data}", "49+ months"),
        (
            "stream quality_audit --store {store} --input {data}/subscriber_feed.parquet",
            "late_rows",
        ),
        (
            "stream risk_kpis --store {store} --input {data}/risk_scores.parquet",
            "champion",
        ),
        (
            "validate --store {store} --input {data}/subscriber_extract.parquet"
            " --dictionary {data}/allowed_levels.parquet",
            "service_conflict",
        ),
    ],
    ids=["sql", "query", "audit", "kpis", "validate"],
)
def test_commands_print_results(spark, copied, dirty_dir, capsys, command, shown):
    assert (
        cli.main(
            [
                arg.format(store=copied.root, data=dirty_dir)
                for arg in shlex.split(command)
            ],
            spark,
        )
        == 0
    )
    assert shown in capsys.readouterr().out


def test_published_dashboard_matches_export(spark, copied):
    assert cli.main(["dashboard", "--store", copied.root], spark) == 0
    export = copied.read(modelling.DASHBOARD_SCORES).toPandas()
    total = copied.read(dashboards.RISK_SLICES).where("all_mask = 15").first()
    assert (total.customer_count, total.predicted_churners) == (
        len(export),
        sum(export.predicted_churn == "Yes"),
    )
    assert total.avg_churn_probability == pytest.approx(export.churn_probability.mean())
    top_at_risk = copied.read(dashboards.TOP_AT_RISK).toPandas()
    assert (
        top_at_risk.churn_probability.nlargest(100).tolist()
        == export.churn_probability.nlargest(100).tolist()
    )
