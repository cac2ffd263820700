"""Every job that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from crease.operators.reference_sql import QUERIES
from crease.plans import jobs
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_small_archive(spark, small_folder, name):
    assert_same(getattr(jobs, name)(spark, small_folder), small_folder, QUERIES[name])


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_odd_archive(spark, odd_folder, name):
    assert_same(getattr(jobs, name)(spark, odd_folder), odd_folder, QUERIES[name])
