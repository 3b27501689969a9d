import csv
import itertools
import sys
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, udf

from tenura.errors import InvalidInputError, MissingInputError, TenuraError
from tenura.session import map_concurrently
from tenura.sources import scratch
from tenura.sources.csv_files import read_csv, read_lines, write_csv
from tenura.sources.filesystem import is_file
from tenura.sources.package import ship_package
from tenura.sources.parquet_files import read_table, write_parquet
from tenura.sources.scratch import scratch_folder
from tenura.sources.small_tables import collect_bounded, create_small_df
from tenura.sources.store import Output, Store
from tests.made_up import collect_sorted

NUMBERS = Output("tables/numbers", "count")
LETTERS = Output("exports/letters", "spell")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    characters = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "\N{BYTE ORDER MARK}",
        "\N{CREDIT CARD}",
    ]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(characters, repeat=length)
    ]
    rows = [
        (text, 0.1 + 0.2, text)
        for text in (*texts, "NaN", "null", "N/A", 'note, "long"\n' * 5000)
    ]
    rows += [
        (None, None, None),
        ("x", 5e-324, None),
        (None, -1.7976931348623157e308, "x"),
    ]
    df = create_small_df(spark, rows, "first string, number double, last string")

    write_csv(df.limit(1), str(tmp_path))
    write_csv(df.repartition(3), str(tmp_path))
    assert collect_sorted(read_csv(spark, str(tmp_path), df.schema)) == collect_sorted(
        df
    )

    stdlib_values = []
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            stdlib_values += [record["last"] for record in csv.DictReader(file)]
    assert sorted(stdlib_values) == sorted(last or "" for *_, last in rows)


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(InvalidInputError, match="will not be replaced"):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_lines_are_numbered_per_file_across_input_splits(spark, tmp_path):
    lines_with_blanks = [
        f"line {number}" if number % 9 else "" for number in range(1, 500)
    ]
    files = {"long.csv": lines_with_blanks, "short one.csv": ["a", "b"]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())

    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(
        (Path(name).name.replace("%20", " "), line_no, text)
        for name, line_no, text in lines
    ) == [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]


def test_read_table_error_names_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="billing.parquet"):
        read_table(spark, str(tmp_path), "billing")
    spark.range(1).select(lit("A").alias("customer_id")).write.parquet(
        str(tmp_path / "billing.parquet")
    )
    with pytest.raises(InvalidInputError, match="monthly_charges, total_charges"):
        read_table(spark, str(tmp_path), "billing")


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(InvalidInputError, match="more than 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            applicationId="app", master="yarn", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_folder(configured_session, "x").startswith(
        "hdfs:///shared/tenura-app/x-"
    )
    with pytest.raises(TenuraError, match="spark.checkpoint.dir"):
        scratch_folder(make_cluster_session({}), "x")


def test_cleanup_scratch_removes_only_files_created_by_current_process(
    spark, monkeypatch
):
    untracked_df = scratch.materialize(spark.range(3), "kept")
    monkeypatch.setattr(scratch, "_own_folders", set())
    tracked_files = scratch.materialize(spark.range(3), "discarded").inputFiles()
    scratch.cleanup_scratch(spark)
    assert not any(is_file(spark, file) for file in tracked_files)
    assert untracked_df.count() == 3


def test_scratch_scope_removes_files_materialized_by_its_threads(spark):
    before_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scratch_scope():
        scoped_files = map_concurrently(
            spark,
            lambda n: scratch.materialize(spark.range(n), "x").inputFiles(),
            [1, 2],
        )
    after_df = scratch.materialize(spark.range(3), "kept")
    assert not any(is_file(spark, file) for files in scoped_files for file in files)
    assert before_df.union(after_df).count() == 6


def test_shipped_package_is_on_executor_python_path(spark):
    ship_package(spark)
    ship_package(spark)
    search_path = (
        spark.range(1).select(udf(lambda: sys.path, "array<string>")()).first()[0]
    )
    (archive,) = {entry for entry in search_path if entry.endswith("tenura-tasks.zip")}
    assert "tenura/ml/logistic_fit.py" in zipfile.ZipFile(archive).namelist()


def test_missing_output_error_names_producing_phase(store):
    with pytest.raises(MissingInputError, match="run 'count' first"):
        store.read(NUMBERS)


def test_table_can_be_read_and_overwritten_in_same_update(spark, store):
    with store.update() as transaction:
        transaction.write(NUMBERS, spark.range(3))
    for _ in range(3):
        with store.update() as transaction:
            transaction.write(NUMBERS, store.read(NUMBERS).selectExpr("id * 2 AS id"))
    assert sorted(Store(spark, store.root).read(NUMBERS).collect()) == [
        (0,),
        (8,),
        (16,),
    ]
    assert len(list(Path(store.root, NUMBERS.name).iterdir())) == 2

    assert store.create_views() == ["numbers"]
    assert spark.sql("SELECT sum(id) FROM numbers").first()[0] == 24


def test_interrupted_update_preserves_previous_table_and_invalidates_export(
    spark, store
):
    with store.update() as transaction:
        transaction.write(NUMBERS, spark.range(3))
        transaction.export(LETTERS, spark.range(3))
    with pytest.raises(KeyboardInterrupt), store.update() as transaction:
        transaction.write(NUMBERS, spark.range(10))
        transaction.export(LETTERS, spark.range(10))
        raise KeyboardInterrupt
    assert store.read(NUMBERS).count() == 3
    assert not store.has(LETTERS)
