from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from rollwright.session import build_session
from tests.brute_force import Tables
from tests.support.odd_fleet import generate_edge_case_fleet
from tests.support.tables import write_fleet


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone has a DST transition within the data, to verify no result depends on it."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("rollwright tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples_dir) -> Tables:
    return Tables(str(samples_dir / "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Tables:
    return Tables(
        write_fleet(
            tmp_path_factory.mktemp("odd"),
            n_files=2,
            **generate_edge_case_fleet(seed=1),
        )
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Tables:
    return Tables(write_fleet(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a function that submits ``run_job(name)`` to a thread pool and returns the futures by job name.

    Only the jobs used by the module's selected tests are submitted.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    ]
    job_names = {test.callspec.params["name"]: None for test in tests}
    with ThreadPoolExecutor(4) as pool:
        yield lambda run_job: {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
