"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from moodwire.operators import joins, lookup, ordering
from moodwire.operators.scoring import Scorer
from tests import builders, odd_rows


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Let streaming queries share the codegen cache.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_capture() -> str:
    """Path to a capture with a few thousand posts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_capture(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small capture of edge cases: nulls, duplicates, ties and malformed records."""
    return builders.write_capture(
        tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_capture(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a capture whose tables are all empty."""
    return builders.write_capture(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_capture", "odd_capture"])
def any_capture(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case captures."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def scorer(spark: SparkSession) -> Scorer:
    return Scorer(builders.make_lexicon_df(spark, builders.WORD_LIST))


@pytest.fixture
def tiny_limits(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Lower every size threshold so that a few rows exercise the large-input code paths."""
    monkeypatch.setattr(lookup, "MAX_INLINE_BYTES", 1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(joins, "MAX_SALTS", 4)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    monkeypatch.setattr(ordering, "ROWS_PER_SORT", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(params=["usual_limits", "tiny_limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the default thresholds and :func:`tiny_limits`."""
    if request.param == "tiny_limits":
        request.getfixturevalue("tiny_limits")
