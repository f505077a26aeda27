"""Every job runs on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from docweave.jobs import JOBS


def test_every_job_is_listed_once():
    assert len(set(JOBS.values())) == len(JOBS)


@pytest.fixture(scope="module")
def odd():
    from tests.conftest import data_root

    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_tables(spark, odd, name):
    df = JOBS[name](spark, odd)
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns))
    assert rows is not None
