"""Every job that has reference SQL beside it returns the same rows as DuckDB.

Checked on the sf0.01 tables and on the dirty copy (nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

from fleetlens.plans import apps, capacity, screening, storage
from fleetlens.streaming import jobs as streaming
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_root

MODULES = [apps, capacity, screening, storage, streaming]


def _cases():
    for module in MODULES:
        for name in sorted(vars(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                yield pytest.param(getattr(module, job), getattr(module, name), id=job)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", list(_cases()))
def test_job_matches_reference_sql(spark, job, sql, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(spark_rows(job(spark, path)), duckdb_rows(path, sql))
