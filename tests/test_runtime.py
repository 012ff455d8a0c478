"""Tests for shared storage, committed outputs and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from riskframe import cli, runtime
from riskframe.functions.values import text_sql
from riskframe.sources.files import temporary_folder
from riskframe.sources.outputs import MergedTable, Output, keep_latest_by_key
from tests.support import assert_same_rows


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.make_scratch_path(spark, "anything").startswith(checkpoint_dir)
    runtime.materialize(spark.range(3))
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))


def test_temporary_folder_removes_only_its_own_files_on_error(spark, tmp_path):
    (tmp_path / "kept").touch()
    with pytest.raises(KeyError), temporary_folder(spark, str(tmp_path)) as folder:
        Path(folder, "page").touch()
        raise KeyError
    assert list(tmp_path.iterdir()) == [tmp_path / "kept"]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="More than 2 things"):
        runtime.collect_bounded(spark.range(3), 2, "things")


def test_strings_round_trip_as_sql_literals(spark):
    texts = ["", "plain words", "it's", "\\n\n", "${spark.master}", "🙂\x00"]
    assert list(spark.sql(f"select {', '.join(map(text_sql, texts))}").first()) == texts


def test_failed_commit_preserves_previous_output(spark, output):
    store = Output(spark, f"{output}/not a [glob]")
    with pytest.raises(FileNotFoundError):
        store.latest()
    store.publish(rows=spark.range(2))
    with pytest.raises(ZeroDivisionError), store.commit() as folder:
        spark.range(5).write.parquet(f"{folder}/rows")
        raise ZeroDivisionError
    assert store.read("rows").count() == 2
    store.publish(rows=spark.range(3))
    assert store.read("rows").count() == 3
    assert store.read_appended("rows", "id long").count() == 5


def test_compaction_preserves_upserts(spark, output, at_scale):
    store = Output(spark, output)
    table = MergedTable(
        store, "rows", "id long, batch_no long", keep_latest_by_key("id")
    )
    assert table.read().count() == 0
    for batch_no in range(4):
        with store.commit() as folder:
            table.upsert(
                folder,
                spark.range(batch_no, batch_no + 2).selectExpr(
                    "id", f"{batch_no}L as batch_no"
                ),
            )
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)])
    assert table.unmerged().count() == 6


def test_cli_requires_output_for_stateful_jobs():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["score_store_upsert", "/data"])


def test_cli_runs_job(spark, tiny, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["evaluate_predictions", tiny, "--threshold", "0.25", "--save", output])
    assert {row.threshold for row in spark.read.parquet(output).collect()} == {0.25}
