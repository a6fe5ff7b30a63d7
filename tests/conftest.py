"""Fixtures shared by all tests."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, SparkSession

from millrace.session import build_session, create_small_dataframe

# Every Hypothesis example runs Spark jobs, so use few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with daylight saving, to expose time zone dependencies.

    Failed tasks are retried, as on a cluster.
    """
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("millrace-tests", "local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, Iterable[Sequence]], DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def jdbc_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory database in Spark's bundled Derby, with logging disabled."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
