"""Data contract checks that detect a swapped, corrupt or mislabelled delivery before training."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from riskframe.functions.features import DERIVED_FEATURE_NAMES, add_derived_features
from riskframe.functions.values import string_array_sql
from riskframe.operators.hygiene import has_unknown_gender
from riskframe.operators.profile import get_column_kinds
from riskframe.plans import job
from riskframe.plans.intake.loading import list_delivery_files, read_delivery_lines
from riskframe.runtime import materialize
from riskframe.sources import deliveries
from riskframe.sources.contract import ID, TARGET, read_contract
from riskframe.sources.outputs import Output
from riskframe.sources.tables import read_table

INTEGER_COLUMNS = ("days_birth", "cnt_children")
AMOUNT_COLUMNS = ("amt_income_total", "amt_credit")

# Check name -> (SQL for the observed value over a file's or table's metrics, pass condition template).
ROW_CHECKS = {
    "rows": ("kept", "{} > 0"),
    "both_classes": ("sign(repaid) + sign(defaulted)", "{} = 2"),
    "target_rate": ("try_divide(target_sum, kept)", "{0} > 0.05d and {0} < 0.12d"),
    "id_null": ("without_id", "{} = 0"),
    "id_repeated": ("repeated_ids", "{} = 0"),
    "target_domain": ("kept - repaid - defaulted", "{} = 0"),
}
FILE_CHECKS = {
    "header": ("int(header_ok is not null)", "{} = 1"),
    **ROW_CHECKS,
    "integer_kind": ("not_whole", "{} = 0"),
    "float_kind": ("unreadable_amount", "{} = 0"),
}


def _aggregate_check_metrics(
    df: DataFrame, group_cols: list[str], violations: dict[str, str]
) -> DataFrame:
    """Aggregate the ``ROW_CHECKS`` metrics and a row count for each of ``violations``, per group."""
    row_metrics = {
        "kept": "1",
        "target_sum": TARGET,
        "repaid": f"{TARGET} = 0",
        "defaulted": f"{TARGET} = 1",
        "without_id": f"{ID} is null",
        **violations,
    }
    sums = [F.sum(name).alias(name) for name in row_metrics]
    return (
        df.selectExpr(
            *group_cols,
            ID,
            *(f"double({expr}) as {name}" for name, expr in row_metrics.items()),
        )
        .groupBy(*group_cols, ID)
        .agg(*sums)
        .groupBy(*group_cols)
        .agg(*sums, F.expr(f"count_if({ID} is not null and kept > 1) as repeated_ids"))
    )


def _evaluate_checks(
    metrics_df: DataFrame,
    group_cols: list[str],
    checks: dict[str, tuple],
    passed_col: str,
) -> DataFrame:
    """Return one row per group and check; ``passed_col`` is true if all of the group's checks pass."""
    results_sql = ", ".join(
        f"""struct('{name}' as check_name, double({observed}) as observed,
                   coalesce({rule.format(observed)}, false) as passed)"""
        for name, (observed, rule) in checks.items()
    )
    return metrics_df.selectExpr(
        *group_cols, f"array({results_sql}) as results"
    ).selectExpr(
        *group_cols, "inline(results)", f"array_min(results.passed) as {passed_col}"
    )


@job
def application_contract_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run every contract check on every delivered file, and publish the results as ``report``."""
    contract = read_contract(spark, data_dir)
    lines_df = read_delivery_lines(spark, data_dir, folder)
    violations = {
        "not_whole": " or ".join(f"not ({name} % 1 <=> 0)" for name in INTEGER_COLUMNS),
        "unreadable_amount": " or ".join(
            f"coalesce(raw.{name}, '') != '' and {name} is null"
            for name in AMOUNT_COLUMNS
        ),
    }
    # Checkpoint so that the status filter does not parse every line a second time.
    records_df = materialize(
        deliveries.parse_records(lines_df, contract).selectExpr(
            "file_name",
            "status",
            ID,
            TARGET,
            *(f"{condition} as {name}" for name, condition in violations.items()),
        )
    )
    valid_df = records_df.filter(col("status") == deliveries.STATUS_KEPT)
    metrics_df = (
        list_delivery_files(lines_df, folder)
        .join(
            deliveries.get_files_with_valid_header(lines_df, contract),
            "file_name",
            "left",
        )
        .join(
            _aggregate_check_metrics(
                valid_df, ["file_name"], {name: name for name in violations}
            ),
            "file_name",
            "left",
        )
    )
    report_df = _evaluate_checks(
        metrics_df.fillna(0), ["file_name"], FILE_CHECKS, "file_passed"
    )
    return Output(spark, output).publish(report=report_df)["report"]


@job
def application_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the training table's column order, column types, IDs, labels and derived features.

    Rows with a null target or the 'XNA' gender are filtered out first, as during ingestion. A missing
    column is treated as all null.
    """
    contract = read_contract(spark, data_dir)
    applications_df = read_table(spark, data_dir, "applications")
    kinds = get_column_kinds(applications_df)
    n_order_mismatches = sum(
        actual != expected for actual, expected in zip_longest(kinds, contract.kinds)
    )
    n_type_mismatches = sum(
        kinds.get(name, kind) != kind for name, kind in contract.kinds.items()
    )
    non_finite_sql = " or ".join(
        f"not abs({name}) < double('inf')" for name in DERIVED_FEATURE_NAMES
    )
    required_types = {ID: "long", TARGET: "long", "code_gender": "string"}
    applications_df = applications_df.withColumns(
        {
            name: lit(None).cast(required_types[name])
            for name in required_types
            if name not in kinds
        }
    )
    features_df = add_derived_features(
        applications_df.filter(col(TARGET).isNotNull() & ~has_unknown_gender())
    )
    metrics_df = _aggregate_check_metrics(
        features_df, [], {"overflowing": f"coalesce({non_finite_sql}, false)"}
    ).fillna(0)
    checks = {
        "column_order": (str(n_order_mismatches), "{} = 0"),
        "column_kinds": (str(n_type_mismatches), "{} = 0"),
        **ROW_CHECKS,
        "derived_finite": ("overflowing", "{} = 0"),
    }
    return _evaluate_checks(metrics_df, [], checks, "table_passed")


@job
def csv_header_drift(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Report missing, unexpected, duplicate and reordered header columns in each delivered file."""
    specs_df = read_table(spark, data_dir, "column_specs")
    expected_positions_df = specs_df.selectExpr(
        "upper(column_name) as header_name", "column_no as expected_no"
    )
    # Reading the contract also checks that the column specs table is small enough to broadcast.
    header_names_sql = string_array_sql(
        name.upper() for name in read_contract(spark, data_dir).kinds
    )
    problem_sql = """case when expected_no is null then 'unexpected'
                      when found_no is null then 'missing'
                      when occurrences > 1 then 'repeated'
                      when found_no != expected_no then 'moved' end"""
    lines_df = read_delivery_lines(spark, data_dir, folder)
    actual_headers_df = lines_df.filter("line_no = 1 and line_text != ''").selectExpr(
        "file_name", "posexplode(split(line_text, ',')) as (place, header_name)"
    )
    expected_headers_df = list_delivery_files(lines_df, folder).selectExpr(
        "*", f"explode({header_names_sql}) as header_name"
    )
    return (
        actual_headers_df.unionByName(expected_headers_df, allowMissingColumns=True)
        .groupBy("file_name", "header_name")
        .agg(
            F.expr("min(place) + 1 as found_no"), F.expr("count(place) as occurrences")
        )
        .join(broadcast(expected_positions_df), "header_name", "left")
        .selectExpr(
            "file_name",
            "header_name",
            f"{problem_sql} as problem",
            "expected_no",
            "found_no",
        )
        .filter("problem is not null")
    )
