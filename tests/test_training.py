"""Tests for model training, comparison, tuning and promotion."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from riskframe.functions.features import DERIVED_FEATURE_NAMES, add_derived_features
from riskframe.models.bundle import Bundle, ContractError
from riskframe.plans.features import splits
from riskframe.plans.profiling.reports import read_usable_applications
from riskframe.plans.training import baselines
from tests.support import load, roc_auc

SMALL_ENSEMBLE_PARAMS = {
    "random_forest": {"numTrees": 20},
    "boosted_trees": {"n_estimators": 30},
}
REGULARIZATION_PARAMS = {"reg_lambda": 1.0}


@pytest.mark.parametrize(
    "query",
    [
        baselines.logistic_baseline,
        baselines.random_forest_model,
        baselines.boosted_trees_model,
    ],
)
def test_each_model_family_meets_minimum_holdout_auc(spark, small, query):
    rows = sorted(query(spark, small).collect())
    assert [row[:3] for row in rows] == sorted(
        splits.stratified_split(spark, small).collect()
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    assert roc_auc([row for row in rows if row.split == "test"]) > 0.66
    assert (
        abs(
            np.mean(
                [row.probability - row.target for row in rows if row.split == "train"]
            )
        )
        < 0.005
    )


def test_logistic_coefficients_minimize_l2_regularized_loss(spark, rough):
    features_df = add_derived_features(read_usable_applications(spark, rough)).select(
        "target", *DERIVED_FEATURE_NAMES
    )
    y, *columns = np.array(features_df.collect(), dtype=float).T
    x = np.array(
        [np.nan_to_num(column, nan=np.nanmedian(column)) for column in columns]
    ).T
    x = np.column_stack([(x - x.mean(axis=0)) / x.std(axis=0), np.ones(len(y))])
    weights = np.zeros(10)
    penalty = np.diag([1.0] * 9 + [0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    actual = dict(baselines.logistic_coefficients(spark, rough).collect())
    assert actual == pytest.approx(
        dict(zip([*DERIVED_FEATURE_NAMES, "intercept"], weights)), abs=1e-6
    )


def test_out_of_fold_predictions_have_no_data_leakage(spark, tiny):
    scores_df = baselines.out_of_fold_predictions(
        spark, tiny, model="boosted_trees", params=REGULARIZATION_PARAMS
    )
    rows = sorted(scores_df.collect())
    assert [row[:3] for row in rows] == sorted(
        splits.stratified_folds(spark, tiny).collect()
    )
    # 300 trees overfit a dataset this small, so any leakage would give a perfect AUC.
    assert roc_auc(rows) < 0.9


def test_ablation_reports_feature_counts(spark, tiny):
    baseline, full = sorted(baselines.feature_ablation(spark, tiny).collect())
    assert (baseline[:2], full[:2]) == ((False, 74), (True, 83))
    assert (baseline.n_train, baseline.n_test) == (full.n_train, full.n_test)
    assert baseline.pr_auc != full.pr_auc


def test_loaded_bundle_scores_match_fitted_model(spark, tiny):
    rows = baselines.bundle_round_trip(spark, tiny).collect()
    assert rows
    for row in rows:
        assert row.probability == pytest.approx(row.probability_before, abs=1e-12)
        assert (row.threshold, row.decision) == (0.5, row.probability >= 0.5)


def test_bundles_fail_closed(spark, tiny, output):
    with pytest.raises(FileNotFoundError):
        Bundle.load(spark, output)
    baselines.synthetic_bundle(spark, tiny, output=output, rows=60)
    bundle = Bundle.load(spark, output)
    assert bundle.score(spark.range(1), bundle.inputs, threshold=0.0).first().decision
    with pytest.raises(ContractError, match="flag_email"):
        bundle.score(spark.range(1), replace(bundle.inputs, binary=()))

    replace(bundle, metadata={"libraries": {"pyspark": "0.1"}}).save(spark, output)
    with pytest.warns(UserWarning, match="0.1"):
        Bundle.load(spark, output)
    max(Path(output).glob("*/input_contract.json")).unlink()
    with pytest.raises(ContractError, match="no input contract"):
        Bundle.load(spark, output)
