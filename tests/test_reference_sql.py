"""Every job that has reference SQL returns exactly what the SQL states.

The SQL (DuckDB dialect, kept beside the plans) defines the warehouse load
and each query over the raw tables; the Spark jobs must give the same
multiset of rows on the small table set and on the set with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import duck_connection, same_rows
from vitrine import jobs
from vitrine.plans.sql import reference_queries

SQL = reference_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    source = f"{data_dir}/{folder}"
    got = getattr(jobs, name)(spark, source).collect()
    expected = duck_connection(source).execute(SQL[name]).fetchall()
    ok, message = same_rows(got, expected)
    assert ok, message
