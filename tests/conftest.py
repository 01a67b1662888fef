import os
from pathlib import Path
from uuid import uuid4

import pytest

from erario.operators import joins, pagerank
from erario.session import build_session, temporarily
from erario.sources.lake import Lake
from erario.sources.warehouse import Warehouse
from tests.made_up_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers must be able to import the package and the tests' network stub.
    repo_root = str(Path(__file__).parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so the tests use one far from UTC.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def realistic() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "área de dados"))


@pytest.fixture
def published(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "published"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"test_{uuid4().hex}", str(tmp_path / "gold tables"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths: split hot keys, and disable auto-broadcast and partition coalescing."""
    monkeypatch.setattr(joins, "HARMLESS_BYTES", 0)
    monkeypatch.setattr(pagerank, "HOT_DEGREE", 3)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporarily(spark, overrides):
        yield
