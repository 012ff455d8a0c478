from pathlib import Path

import pytest

from riskframe.operators import expiry, lookup, ordered
from riskframe.session import create_local_session
from riskframe.sources import outputs
from tests import rough_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        # Daylight saving and a half-hour offset expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "300",
    }
    session = create_local_session(8, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough(tmp_path_factory, small) -> str:
    """Write multi-file tables with extra nulls, non-finite numbers, duplicates, ties and hot keys."""
    folder = tmp_path_factory.mktemp("rough")
    rough_tables.write(small, folder)
    return str(folder)


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def at_scale(monkeypatch):
    """Lower every size threshold so that small tables exercise the large-scale code paths."""
    monkeypatch.setattr(ordered, "SLICE_ROWS", 25)
    monkeypatch.setattr(ordered, "MAX_CUTS", 30)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "SALTS", 5)
    monkeypatch.setattr(expiry, "WALK_LIMIT", 20)
    monkeypatch.setattr(outputs, "COMPACT_EVERY", 2)
