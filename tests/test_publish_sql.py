"""Publishing jobs' reports against their SQL statements."""

from __future__ import annotations

import pytest

from retailmart import jobs
from retailmart.plans import warehouse_sql

from .oracle import assert_matches, duck_connection


@pytest.mark.parametrize("name,sql", [
    ("export_star_csv", warehouse_sql.EXPORT_STAR_CSV_SQL),
    ("export_store_day_files", warehouse_sql.EXPORT_STORE_DAY_FILES_SQL),
    ("apply_repairs", warehouse_sql.APPLY_REPAIRS_SQL),
])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_report_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_matches(getattr(jobs, name)(spark, folder), duck_connection(folder), sql)
