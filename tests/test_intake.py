"""Tests for ingesting CSV deliveries. The corrupt lines are synthetic."""

import gzip
import json
from pathlib import Path

import pytest

from riskframe.plans.intake import checks, loading
from riskframe.sources import deliveries
from riskframe.sources.contract import ColumnContract, FeatureGroups
from riskframe.sources.outputs import Output
from riskframe.sqlfiles import load_sql
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    load,
    write_deliveries,
)

CONTRACT = ColumnContract(
    {"target": "integer", "code_gender": "text", "amount": "float"}, FeatureGroups()
)
CASES = {
    "1,F, 2.5e1 ": ("kept", 1.0, "F", 25.0),
    '300,"a,""b""",.5': ("kept", 300.0, 'a,"b"', 0.5),
    '"0","", 1d': ("kept", 0.0, None, None),
    "0, x\\ ,1e999": ("kept", 0.0, " x\\ ", None),
    "0,xna,NaN": ("kept", 0.0, "xna", None),
    "0,#,0x10": ("kept", 0.0, "#", None),
    "1": ("kept", 1.0, None, None),
    "#1,F,1": ("no_target", None, "F", 1.0),
    "  ": ("no_target", None, None, None),
    "yes,XNA,1": ("no_target", None, "XNA", 1.0),
    "1,XNA,Infinity": ("xna_gender", 1.0, "XNA", None),
    '1,"open,2': ("malformed", None, None, None),
    "1,F,2,": ("malformed", None, None, None),
}


def test_parses_edge_case_records(spark, tmp_path):
    (tmp_path / "a b+c%.csv").write_bytes(
        "\r\n".join(["TARGET,CODE_GENDER,AMOUNT", "", *CASES]).encode()
    )
    (tmp_path / "late").mkdir()
    (tmp_path / "late" / "z.csv.gz").write_bytes(
        gzip.compress(b"target,code_gender,amount\n1,F,2\n")
    )
    records_df = deliveries.parse_records(
        deliveries.read_lines(spark, str(tmp_path)), CONTRACT
    )
    expected = [
        ("a b+c%.csv", line_no, *case) for line_no, case in enumerate(CASES.values(), 3)
    ]
    assert_same_rows(
        records_df.select("file_name", "line_no", "status", *CONTRACT.kinds),
        [*expected, ("late/z.csv.gz", 2, "bad_header", None, None, None)],
    )


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path):
    path = tmp_path / "long.csv"
    path.write_text("".join(f"{line_no}\n" for line_no in range(1, 5001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines_df = deliveries.read_lines(spark, str(path))
        assert lines_df.rdd.getNumPartitions() > 10
        assert_same_rows(
            lines_df,
            [("long.csv", line_no, str(line_no)) for line_no in range(1, 5001)],
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_ingestion_is_idempotent(spark, tiny, tmp_path, output):
    folder = write_deliveries(tiny, tmp_path / "in")
    for _ in range(2):
        report_df = loading.ingest_application_csv(
            spark, tiny, folder=folder, output=output
        )
    assert_matches_sql(report_df, tiny, load_sql("ingest_application_csv"))
    store = Output(spark, output)
    n_valid = report_df.filter("status = 'kept'").count()
    assert store.read("applications").count() == n_valid
    assert len(store.read("applications").drop("file_name", "line_no").columns) == 122
    assert store.read("quarantine").count() == report_df.count() - n_valid
    counts = json.loads(max(Path(output).glob("*/counts.json")).read_text())
    assert (counts["before"], counts["after"]) == (report_df.count(), n_valid)


def test_missing_input_error_includes_path(spark, tiny, tmp_path):
    with pytest.raises(FileNotFoundError, match="application deliveries.*nowhere"):
        loading.ingest_application_csv(spark, tiny, folder=str(tmp_path / "nowhere"))


def test_table_checks_detect_duplicates_and_schema_drift(spark, small, tmp_path):
    assert all(
        row.table_passed
        for row in checks.application_table_checks(spark, small).collect()
    )
    table = load(small, "applications")
    table = table.drop_columns("flag_email").append_column(
        "flag_email", table["flag_email"].cast("string")
    )
    append_rows(tmp_path, "column_specs", load(small, "column_specs"))
    append_rows(tmp_path, "applications", table)
    append_rows(tmp_path, "applications", table.slice(0, 50))
    report = checks.application_table_checks(spark, str(tmp_path)).collect()
    failed_checks = {row.check_name for row in report if not row.passed}
    assert failed_checks == {"column_order", "column_kinds", "id_repeated"}
    assert not any(row.table_passed for row in report)


def test_missing_columns_fail_table_checks(spark, tiny, tmp_path):
    append_rows(tmp_path, "column_specs", load(tiny, "column_specs"))
    append_rows(
        tmp_path,
        "applications",
        load(tiny, "applications").drop_columns(["code_gender", "sk_id_curr"]),
    )
    report = checks.application_table_checks(spark, str(tmp_path)).collect()
    assert {row.check_name for row in report if not row.passed} == {
        "column_order",
        "id_null",
    }


def test_files_without_readable_lines_fail_contract_checks(spark, tiny, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "empty.csv").touch()
    (tmp_path / "_late.csv").write_text("SK_ID_CURR\n1\n")
    report_df = checks.application_contract_checks(spark, tiny, folder=str(tmp_path))
    failed_df = report_df.filter("not file_passed").groupBy("file_name").count()
    assert dict(failed_df.collect()) == {"a b/empty.csv": 9, "_late.csv": 9}
    drift_df = (
        checks.csv_header_drift(spark, tiny, folder=str(tmp_path))
        .groupBy("problem")
        .count()
    )
    assert dict(drift_df.collect()) == {"missing": 2 * 122}
