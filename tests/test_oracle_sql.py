"""Every query that ships a DuckDB statement of its result must agree with it on sf0.01."""

import glob
import os

import pytest

from callscope.operators import scorecards
from callscope.plans import jobs
from tests.oracle import assert_same, duck

SQL_FILES = sorted(glob.glob(os.path.join(os.path.dirname(scorecards.__file__), "*.sql")))
NAMES = [os.path.splitext(os.path.basename(p))[0] for p in SQL_FILES]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, sf001, con, name):
    with open(os.path.join(os.path.dirname(scorecards.__file__), name + ".sql")) as f:
        sql = f.read()
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, con, sql)
