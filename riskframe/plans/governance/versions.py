"""List, validate and export registered model versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from riskframe.functions.times import to_micros
from riskframe.models.registry import ModelRegistry
from riskframe.operators import linear
from riskframe.operators.gates import PRODUCTION_ALIAS, get_current_aliases
from riskframe.plans import job
from riskframe.runtime import materialize
from riskframe.sources.contract import read_contract
from riskframe.sources.outputs import Output
from riskframe.sources.tables import SCHEMAS, read_table

_EXPORT_SCHEMA = f"""
    {SCHEMAS["model_bundles"]},
    provenance struct<alias_name: string, model_version: bigint, run_id: bigint, model: string>,
    alias_name string"""


@job
def registry_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every registered version with its source run and current aliases."""
    versions_df = read_table(spark, data_dir, "model_bundles").select(
        "model_version", "run_id"
    )
    runs_df = read_table(spark, data_dir, "training_runs").join(
        versions_df, "run_id", "left_semi"
    )
    aliases_df = (
        get_current_aliases(read_table(spark, data_dir, "alias_moves"))
        .groupBy("model_version")
        .agg(array_join(sort_array(collect_list("alias_name")), ",").alias("aliases"))
    )
    return (
        versions_df.join(runs_df, "run_id", "left")
        .join(aliases_df, "model_version", "left")
        .select("model_version", "run_id", "model", "imbalance", "pr_auc", "aliases")
        .fillna({"aliases": ""})
    )


@job
def bundle_metrics_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bundle metrics that do not exactly match those logged by the source run."""
    bundles_df = read_table(spark, data_dir, "model_bundles")
    runs_df = read_table(spark, data_dir, "training_runs").join(
        bundles_df, "run_id", "left_semi"
    )
    metric_structs_sql = ", ".join(
        f"""struct('{metric}' as metric, nanvl(bundle.{metric}, null) as recorded,
                   nanvl(run.{metric}, null) as logged)"""
        for metric in linear.RECORDED_METRICS
    )
    return (
        bundles_df.alias("bundle")
        .join(runs_df.alias("run"), "run_id", "left")
        .selectExpr("model_version", f"inline(array({metric_structs_sql}))")
        .withColumn("drifted", ~col("recorded").eqNullSafe(col("logged")))
    )


@job
def bundle_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each bundle against the committed contract and report its threshold and fingerprint."""
    bundles_df = read_table(spark, data_dir, "model_bundles")
    registered_micros = to_micros("registered_at").alias("registered_at")
    fingerprint_fields = struct(
        "model_version", "run_id", registered_micros, *linear.RECORDED_METRICS
    )
    fingerprint = sha2(
        to_json(fingerprint_fields, {"ignoreNullFields": "false"}), 256
    ).substr(1, 16)
    return linear.add_contract_status(
        bundles_df, read_contract(spark, data_dir).inputs
    ).select(
        "model_version",
        "status",
        "n_missing",
        "n_extra",
        linear.serving_threshold().alias("threshold"),
        fingerprint.alias("fingerprint"),
    )


def read_exports(spark: SparkSession, output: str) -> DataFrame:
    """Read the exported bundles, one per ``alias_name``, each with its ``provenance``."""
    exports_df = Output(spark, output).read("bundles", _EXPORT_SCHEMA)
    return exports_df.withColumn("alias_name", col("provenance.alias_name"))


@job
def export_model_bundles(
    spark: SparkSession,
    data_dir: str,
    *,
    alias: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the bundle for the given alias, or for all aliases, with provenance metadata.

    The model, input contract and metadata are written to one file per alias. Bundles without an
    input contract are rejected. Aliases that are rejected or not requested keep their previous export.
    """
    aliases_df = get_current_aliases(read_table(spark, data_dir, "alias_moves"))
    if alias is not None:
        aliases_df = aliases_df.filter(col("alias_name") == alias)
        if aliases_df.isEmpty():
            raise LookupError(f"The alias {alias!r} was never pointed at a version.")
    bundles_df = read_table(spark, data_dir, "model_bundles")
    runs_df = read_table(spark, data_dir, "training_runs").join(
        bundles_df, "run_id", "left_semi"
    )
    status_sql = """case when run_id is null then 'no_bundle'
                     when input_fields is null then 'no_input_contract' else 'exported' end"""
    resolved_df = materialize(
        aliases_df.join(bundles_df, "model_version", "left")
        .join(runs_df.select("run_id", "model"), "run_id", "left")
        .withColumn("status", F.expr(status_sql))
    )
    is_exported = col("status") == "exported"
    provenance = struct("alias_name", "model_version", "run_id", "model").alias(
        "provenance"
    )
    exports_df = resolved_df.filter(is_exported).select(
        *bundles_df.columns, provenance, "alias_name"
    )
    store = Output(spark, output)
    if store.commits:
        previous_exports_df = read_exports(spark, store.root)
        exports_df = exports_df.unionByName(
            previous_exports_df.join(exports_df, "alias_name", "left_anti")
        )
    with store.commit() as commit_dir:
        exports_df.write.partitionBy("alias_name").parquet(f"{commit_dir}/bundles")

    detail_exprs = {
        "run_id": col("run_id"),
        "model": col("model"),
        "threshold": linear.serving_threshold(),
        "n_inputs": size("input_fields"),
        "n_terms": size("terms"),
    }
    detail_cols = [
        when(is_exported, expr).alias(name) for name, expr in detail_exprs.items()
    ]
    return resolved_df.select("alias_name", "model_version", "status", *detail_cols)


@job
def point_alias(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: str,
    version: int | None = None,
    alias: str = PRODUCTION_ALIAS,
    destination: str | None = None,
) -> DataFrame:
    """Export a registered model by alias, first reassigning the alias to ``version`` if given.

    ``registry`` is the output path of the training jobs. Returns the current version of every alias.
    """
    model_registry = ModelRegistry(spark, registry, data_dir)
    if version is not None:
        model_registry.move_alias(version, alias)
    model_registry.export(alias, destination)
    return get_current_aliases(model_registry.table("alias_moves"))
