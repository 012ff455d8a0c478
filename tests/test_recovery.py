"""Results stay correct after executor loss drops all cached blocks and shuffle output."""

import pytest
from riskframe.plans.evaluation.metrics import cost_optimal_threshold
from riskframe.plans.governance.runs import promotion_replay
from riskframe.sqlfiles import load_sql
from tests.support import assert_matches_sql, with_executor_loss


@pytest.mark.parametrize("query", [cost_optimal_threshold, promotion_replay])
def test_recovers_from_executor_loss_after_every_checkpoint(
    spark, rough, at_scale, monkeypatch, query
):
    dataframe_cls = type(spark.range(1))
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_executor_loss(spark, dataframe_cls.checkpoint)
    )
    assert_matches_sql(query(spark, rough), rough, load_sql(query.__name__))
