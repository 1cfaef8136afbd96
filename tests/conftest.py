"""Shared fixtures: one local Spark session, the sample-table folder and a fresh work folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from scenelake.session import ensure_checkpoint_dir, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's checkpoint folder."""
    from scenelake.session import work_folder

    return work_folder(spark, "test")
