"""Loads in which a table fails, and checks and profiles of what is stored."""

import os
import statistics
import tempfile

import pytest

from tessera.operators.profile import file_profiles, merge_profiles


def new_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_a_column_of_nulls_has_no_range(spark):
    rows = spark.createDataFrame([("a", None, None), ("b", None, None)], "source_file string, fecha_carga date, n int")
    got = {r.column_name: r for r in merge_profiles(file_profiles("t", rows)).collect()}
    assert (got["n"].null_count, got["n"].min_value, got["n"].distinct_estimate, got["n"].median_estimate) == (2, None, 0, None)
    assert (got["source_file"].min_value, got["source_file"].max_value) == ("a", "b")
