"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it must be set.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from loanlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_folder(name: str) -> str:
    """A table folder under the test data root; skips the test when it is absent."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="loanlens-test-")
    session = build_session("local[4]", "loanlens-tests", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": scratch,
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
