import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt import files
from forecourt.session import (
    HOT_KEY_ROWS,
    LOCAL_JVM_OPTIONS,
    VALUES_PER_ROW,
    local_session,
)
from forecourt.sources import store
from tests import made_up
from tests.helpers import Dataset, CommitFaultInjector, isolated_session, write_tables

CORES = min(8, os.cpu_count())


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        CORES,
        {
            "spark.sql.shuffle.partitions": "4",
            # Far from UTC, so that a job that relies on the session's time zone fails.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Reduce UI overhead: the suite runs thousands of plans whose descriptions go unused.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
            # The tables are too small for the JVM's optimizing compiler to pay off.
            "spark.driver.extraJavaOptions": f"{LOCAL_JVM_OPTIONS} -XX:TieredStopAtLevel=1",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Session with auto-broadcast off and low skew thresholds, to test large-data code paths."""
    limits = {HOT_KEY_ROWS: "10", VALUES_PER_ROW: "10"}
    return isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **limits}
    )


@pytest.fixture(scope="session")
def sample(spark):
    return Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    tables = made_up.generate_edge_case_tables(seed=1)
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("awkward"), **tables))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def datasets(sample, awkward, empty, cramped):
    """Datasets by name: sample data, skewed edge cases in the `cramped` session, and empty data."""
    return {
        "sample": sample,
        "awkward": awkward._replace(spark=cramped),
        "empty": empty,
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def data(request, datasets):
    return datasets[request.param]


@pytest.fixture(scope="module")
def run_ahead(request):
    """Submit a function to a thread pool with the parameters of each selected test in the module.

    On small tables query planning dominates, so serial runs leave all but one core idle.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=min(6, CORES))
    yield lambda func: {
        test.name: pool.submit(func, **test.callspec.params) for test in tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def early_folding():
    """Compact stores every second batch, so that short tests behave like long-running jobs."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store, "FOLD_EVERY", 2)
        yield


@pytest.fixture(scope="module")
def stops():
    injector = CommitFaultInjector(files.touch)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "touch", injector.touch)
        yield injector
