import contextlib
import os
import uuid
from pathlib import Path

import pyarrow as pa
import pytest

from offerlake.operators import skew
from offerlake.session import build_session, session_settings
from offerlake.sources.history import HistoryTable
from tests.support import odd_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny, similar queries: reuse generated code and retain little UI history.
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Mimic a cluster: failed tasks are retried once, and workers run outside the repository checkout.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("offerlake-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables, at a scale factor with enough offers for training."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case tables with nulls, ties, duplicates, hot keys and malformed text."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty tables with the same schemas as the edge-case tables."""
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_tables.SCHEMAS, ())
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(spark, tmp_path):
    """Return a ``HistoryTable`` whose table and namespace do not exist yet."""
    return HistoryTable(
        spark, f"test_{uuid.uuid4().hex}.offers", str(tmp_path / "history")
    )


@pytest.fixture
def nothing_is_small(spark):
    """Disable small-table optimizations: broadcasting, repartitioning of small inputs and AQE partition coalescing."""
    threshold_keys = (
        skew.MAX_BROADCAST_BYTES_KEY,
        skew.MAX_SPREAD_BYTES_KEY,
        "spark.sql.autoBroadcastJoinThreshold",
    )
    settings = dict.fromkeys(threshold_keys, "-1") | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_route(request):
    """Run a test on both the broadcast (small-table) and shuffle (large-table) code paths."""
    if request.param == "shuffled":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture
def small_workers(spark, nothing_is_small, monkeypatch):
    """Fail tasks whose Arrow batches exceed 9 MiB on input or 2 MiB on output, with the session's byte limit unset."""
    dataframe_cls = type(spark.range(0))
    max_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(max_bytes: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > max_bytes:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    def map_in_arrow_with_limits(df, func, schema):
        def apply_with_limits(batches):
            return (
                check_batch_size(2 << 20, result)
                for result in func(
                    check_batch_size(9 << 20, batch) for batch in batches
                )
            )

        return original_map_in_arrow(df, apply_with_limits, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_limits)
    with session_settings(spark, {max_bytes_key: "1g"}):
        spark.conf.unset(max_bytes_key)
        yield
