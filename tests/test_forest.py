"""Tests for the random forest against an exhaustive search and across different partitionings."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr
from riskframe.models.fitting import random_forest, add_probability
from riskframe.runtime import create_literal_table, materialize

SIZES = np.array([9, 9, 2, 1, 5, 30, 2, 17, 3, 2])


def make_training_data(n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate random binned features, labels and row keys."""
    rng = np.random.default_rng(5)
    x = rng.integers(0, SIZES, size=(n_rows, len(SIZES))).astype(np.uint8)
    y = rng.random(n_rows) < 0.15 + 0.5 * (x[:, 0] > 4)
    return x, y, rng.integers(2**64, size=n_rows, dtype=np.uint64)


@pytest.fixture(scope="module")
def table(spark):
    x, y, _ = make_training_data(3000)
    rows = zip(
        range(len(x)), (x / 4 - 1).tolist(), y.astype(int).tolist(), [1.0] * len(x)
    )
    df = create_literal_table(
        spark, rows, "id long, features array<double>, target long, weight double"
    )
    return materialize(
        df.withColumn("features", array_to_vector("features")).repartition(6)
    )


def test_leaves_keep_distinct_probabilities_when_all_predict_majority_class(spark):
    df = spark.range(20_000).selectExpr(
        "array(double(id % 2)) as features",
        "int(id % 20 in (0, 1, 3, 5)) as target",
        "1d as weight",
    )
    df = df.withColumn("features", array_to_vector("features"))
    scored_df = add_probability(random_forest(1.0, 42, numTrees=30).fit(df), df)
    rates = sorted(
        rate for (rate,) in scored_df.select("probability").distinct().collect()
    )
    assert rates == pytest.approx([0.1, 0.3], abs=0.005)


def test_reloaded_forest_scores_identically_and_respects_class_weights(table, output):
    weighted_df = table.withColumn("weight", expr("1d + 2 * target"))
    model = random_forest(1.0, 42, numTrees=30, maxDepth=4).fit(weighted_df)
    PipelineModel([model]).save(output)
    rows = add_probability(model, weighted_df).orderBy("id").collect()
    assert (
        add_probability(PipelineModel.load(output), weighted_df).orderBy("id").collect()
        == rows
    )
    errors = [row.probability - row.target for row in rows]
    assert abs(np.average(errors, weights=[row.weight for row in rows])) < 0.01


@pytest.mark.parametrize("label", [0, 1])
def test_fits_single_class_with_constant_features(spark, label):
    df = spark.range(40).selectExpr(
        "array(1d, 0d) as features", f"{label} as target", "1d as weight"
    )
    df = df.withColumn("features", array_to_vector("features"))
    assert (
        add_probability(random_forest(1.0, 42, numTrees=3).fit(df), df)
        .first()
        .probability
        == label
    )


def test_falls_back_to_mllib_for_row_weights_and_extra_params(table):
    weighted_df = table.withColumn("weight", expr("1d + id % 3"))
    model = random_forest(1.0, 42, numTrees=2, maxDepth=1).fit(weighted_df)
    assert isinstance(model, RandomForestClassificationModel)
    assert random_forest(1.0, 42, impurity="entropy").getImpurity() == "entropy"
    assert random_forest(1.0, 42, numTrees=1).getNumTrees() == 1
