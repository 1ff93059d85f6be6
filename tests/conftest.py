import os
from pathlib import Path

import pandas as pd
import pytest

from slotcast import runtime
from slotcast.queries.dataset import Dataset
from slotcast.queries.panel_sql import BUILD_FEATURE_TABLE
from slotcast.runtime import create_local_session
from slotcast.sources.warehouse import Warehouse
from tests.awkward_park import write_edge_case_tables
from tests.comparing import run_sql


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    session.sparkContext.setLogLevel("ERROR")
    # Use a zone other than UTC or the parks' zone to expose dependencies on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def supplied_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def expected_features(awkward_tables) -> pd.DataFrame:
    """Compute the edge-case dataset's expected features in DuckDB, sorted by ride and timestamp."""
    features_pdf = run_sql(awkward_tables, BUILD_FEATURE_TABLE).to_pandas()
    return features_pdf.sort_values(["ride", "ts"], ignore_index=True)


@pytest.fixture(scope="session")
def stored_features(spark, awkward_tables):
    """Return the stored feature table for the edge-case dataset."""
    return Dataset(spark, awkward_tables).store_features().read_features()


@pytest.fixture
def salted_joins(monkeypatch) -> None:
    """Simulate large-table joins by lowering the broadcast and salting thresholds."""
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(runtime, "ROWS_PER_SALT", 2)


@pytest.fixture
def fixed_partitions(spark):
    """Disable adaptive query execution so that Spark does not coalesce or split partitions."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture
def store(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
