"""Each deterministic report equals its reference SQL run by DuckDB.

The results run on Spark over the test tables at two scales and over the
odd tables (nulls, repeated rows and keys); the SQL runs on DuckDB over the
same Parquet files.
"""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir, duck, normalise
from pollcount import jobs
from pollcount.plans import reference_sql

AS_OF = dt.datetime(2026, 10, 10, 12, 30, 5)
SQL = reference_sql(photo=jobs.DEFAULT_PHOTO, as_of=AS_OF.strftime("%d/%m/%Y %H:%M:%S"))
SCALES = ["sf0.001", "sf0.01", "odd"]


def run_report(spark, name, folder):
    if name == "regional_results":
        return jobs.regional_results(spark, folder, as_of=AS_OF)
    return getattr(jobs, name)(spark, folder)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    df = run_report(spark, name, folder)
    con = duck(folder)
    expected = con.execute(SQL[name])
    expected_cols = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert df.columns == expected_cols
    assert normalise(df.collect()) == normalise(expected_rows)
