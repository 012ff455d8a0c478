"""Tests for the logistic regression fit against its optimality conditions."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from riskframe.models.fitting import MODEL_FAMILIES, add_probability
from riskframe.runtime import create_literal_table


@pytest.fixture(scope="module")
def table(spark):
    """Return training data with numeric features on different scales and a one-hot block with rare categories."""
    rng = np.random.default_rng(3)
    one_hot = np.eye(30)[np.minimum(rng.geometric(0.2, 3000), 29)]
    x = np.column_stack([rng.normal(size=(3000, 3)) * [1, 5, 0.1], one_hot])
    y = (rng.random(len(x)) < 1 / (1 + np.exp(2 - x @ rng.normal(size=33)))).astype(int)
    rows = zip(range(len(x)), x.tolist(), y.tolist(), (1 + 2.0 * y).tolist())
    df = create_literal_table(
        spark, rows, "id long, features array<double>, target long, weight double"
    )
    return df.withColumn("features", array_to_vector("features"))


def fit(df, **params):
    family = MODEL_FAMILIES["logistic_regression"]
    total_weight = df.groupBy().sum("weight").first()[0]
    return family.build(total_weight, 42, **{**family.defaults, **params}).fit(df)


def predict_probabilities(model, df) -> list[float]:
    return [
        row.probability for row in add_probability(model, df).orderBy("id").collect()
    ]


def test_fits_single_class_data(table):
    assert set(predict_probabilities(fit(table.filter("target = 0")), table)) == {0}
