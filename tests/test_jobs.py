"""Every job runs over the smallest tables and returns a frame with named columns."""

import inspect

import pytest

from martkit import jobs

SLOW = {"backfill_monthly_loads", "incremental_daily_load", "warehouse_version_cleanup"}
HELPERS = {"star_from"}


def job_functions():
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in SLOW | HELPERS:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out.append(fn)
    return out


JOBS = job_functions()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs(spark, sf0001, job):
    df = job(spark, sf0001)
    assert df.columns and all(df.columns)
    assert df.count() >= 0


def test_every_job_is_documented():
    assert [j.__name__ for j in JOBS if not j.__doc__] == []
