"""Run history, model versions and aliases, stored as append-only tables. Supports one writer at a time."""

import json
import logging
from dataclasses import replace
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskframe.functions.values import finite_or_null
from riskframe.models.bundle import Bundle
from riskframe.operators import gates
from riskframe.runtime import create_literal_table
from riskframe.sources import files
from riskframe.sources.outputs import Output, write_tables
from riskframe.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

# New runs also store their parameters as JSON, since the ``params`` schema only covers boosting.
# A trained version stores the ``location`` of its saved bundle instead of linear model terms.
_SCHEMAS = {
    **SCHEMAS,
    "training_runs": f"{SCHEMAS['training_runs']}, parameters string",
    "model_bundles": f"{SCHEMAS['model_bundles']}, location string",
}


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class ModelRegistry:
    """A model registry that writes under ``root`` and also reads the tables in ``history_dir``, if given.

    The production bundle is exported to ``<root>/export``, and other aliases to ``<root>/export-<alias>``.
    """

    def __init__(self, spark: SparkSession, root: str, history_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.history_dir = history_dir
        self.export_path = f"{root}/export"

    def export_of(self, alias: str) -> str:
        return self.export_path + (
            "" if alias == gates.PRODUCTION_ALIAS else f"-{quote(alias, safe='')}"
        )

    def _output(self, table_name: str) -> Output:
        return Output(self.spark, f"{self.root}/{table_name}")

    def table(self, table_name: str) -> DataFrame:
        """Read ``training_runs``, ``model_bundles`` or ``alias_moves``, including any historical rows."""
        appended_df = self._output(table_name).read_appended(
            "rows", _SCHEMAS[table_name]
        )
        if self.history_dir is None:
            return appended_df
        return appended_df.unionByName(
            read_table(self.spark, self.history_dir, table_name),
            allowMissingColumns=True,
        )

    def _next(self, table_name: str, id_column: str) -> int:
        return (self.table(table_name).agg(F.max(id_column)).first()[0] or 0) + 1

    def _append(self, table_name: str, rows: list[dict]) -> None:
        self._output(table_name).publish(
            rows=create_literal_table(self.spark, rows, _SCHEMAS[table_name]).coalesce(
                1
            )
        )

    def new_sweep(self) -> int:
        return self._next("training_runs", "sweep_id")

    def log_runs(self, sweep_id: int, run_kind: str, runs: list[dict]) -> list[int]:
        """Append runs, given as dicts keyed by ``training_runs`` column, and return their ids."""
        first_run_id = self._next("training_runs", "run_id")
        common_fields = {
            "sweep_id": sweep_id,
            "run_kind": run_kind,
            "started_at": utc_now(),
        }
        rows = [
            {
                **common_fields,
                **run,
                "run_id": run_id,
                "parameters": json.dumps(run.get("params", {})),
            }
            for run_id, run in enumerate(runs, first_run_id)
        ]
        self._append("training_runs", rows)
        return [row["run_id"] for row in rows]

    def register(self, bundle: Bundle, run_id: int) -> int:
        """Save a bundle as a new model version and return the version number."""
        version = self._next("model_bundles", "model_version")
        input_fields = [
            {"column_name": name, "input_group": group}
            for name, group in bundle.inputs.pairs
        ]
        version_metadata = {
            "model_version": version,
            "run_id": run_id,
            "registered_at": utc_now(),
        }
        row = {**bundle.metadata, **version_metadata, "input_fields": input_fields}
        with self._output("model_bundles").commit(version) as commit_dir:
            replace(
                bundle, metadata={**bundle.metadata, **version_metadata}
            ).write_into(self.spark, commit_dir)
            row["location"] = files.absolute(self.spark, commit_dir)
            write_tables(
                commit_dir,
                rows=create_literal_table(self.spark, [row], _SCHEMAS["model_bundles"]),
            )
        return version

    def move_alias(self, version: int, alias: str = gates.PRODUCTION_ALIAS) -> None:
        """Point an alias at a version; pointing it at an older one is a rollback."""
        if (
            self.table("model_bundles")
            .filter(col("model_version") == version)
            .isEmpty()
        ):
            raise LookupError(f"Version {version} is not registered.")
        # A new move must sort after all existing ones, even if clock skew put their timestamps in the future.
        (last_moved_at,) = self.table("alias_moves").agg(F.max("moved_at")).first()
        move = {
            "alias_name": alias,
            "model_version": version,
            "moved_at": max(utc_now(), last_moved_at or datetime.min),
        }
        self._append(
            "alias_moves", [{**move, "move_id": self._next("alias_moves", "move_id")}]
        )

    def _aliased(self, alias: str) -> DataFrame:
        return gates.get_current_aliases(
            self.table("alias_moves").filter(col("alias_name") == alias)
        )

    def version_behind(self, alias: str) -> DataFrame:
        """Return the ``model_bundles`` row that an alias points to, if any."""
        return self.table("model_bundles").join(
            self._aliased(alias), "model_version", "left_semi"
        )

    def load(self, version_row: Row) -> Bundle:
        """Load the trained or linear bundle for a ``model_bundles`` row."""
        if version_row.location is None:
            return Bundle.from_linear(version_row)
        return Bundle.read_from(self.spark, version_row.location)

    def export(
        self, alias: str = gates.PRODUCTION_ALIAS, destination: str | None = None
    ) -> None:
        """Export the bundle that an alias points to, with the alias, version and run in its metadata."""
        if (version_row := self.version_behind(alias).first()) is None:
            raise LookupError(f"The alias {alias!r} names no registered version.")
        bundle = self.load(version_row)
        tagged_bundle = replace(
            bundle, metadata={**bundle.metadata, "alias_name": alias}
        )
        tagged_bundle.save(self.spark, destination or self.export_of(alias))

    def production_pr_auc(self) -> float | None:
        """Return the logged PR AUC of the production model's run, if any."""
        incumbent_df = (
            self._aliased(gates.PRODUCTION_ALIAS)
            .join(
                self.table("model_bundles").select("model_version", "run_id"),
                "model_version",
            )
            .join(self.table("training_runs"), "run_id")
        )
        return incumbent_df.agg(F.max(finite_or_null("pr_auc"))).first()[0]

    def submit(
        self,
        bundle: Bundle,
        sweep_id: int,
        register: bool = True,
        minimums: dict[str, float] = gates.METRIC_MINIMUMS,
        staging_alias: str | None = None,
    ) -> dict:
        """Log a candidate run and promote it if it passes the quality gate and beats the incumbent.

        If ``staging_alias`` is set, the candidate is registered and exported under it regardless of the outcome.
        """
        (run_id,) = self.log_runs(sweep_id, "candidate", [bundle.metadata])
        incumbent_pr_auc = self.production_pr_auc()
        gate_passed, is_better = (
            create_literal_table(
                self.spark, [bundle.metadata], SCHEMAS["training_runs"]
            )
            .select(
                gates.passes_gate(minimums),
                gates.beats_incumbent(finite_or_null("pr_auc"), lit(incumbent_pr_auc)),
            )
            .first()
        )
        promoted = register and gate_passed and is_better
        if aliases := [
            alias
            for alias in (staging_alias, promoted and gates.PRODUCTION_ALIAS)
            if alias
        ]:
            version = self.register(bundle, run_id)
            for alias in aliases:
                self.move_alias(version, alias)
                self.export(alias)
        log.info(
            "Run %d: gate passed %s, beats incumbent %s.",
            run_id,
            gate_passed,
            is_better,
        )
        return {
            "gate_passed": gate_passed,
            "incumbent_pr_auc": incumbent_pr_auc,
            "promoted": promoted,
        }
