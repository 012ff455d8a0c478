import pytest

from riskframe.llm import frames, shared_keys


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Disable broadcast joins and use many partitions so that small tables get the large-scale plans."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(shared_keys, "LANE_RECORDS", 500)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
