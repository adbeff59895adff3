"""Every named job equals its DuckDB statement, on regular and odd tables."""

import pytest

from cardsentry import expected_sql
from cardsentry.plans import catalog
from tests.compare import assert_same, duck

NAMES = sorted(expected_sql.all_queries())


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, cons, name, tables):
    tables_dir, con = cons[tables]
    df = getattr(catalog, name)(spark, tables_dir)
    assert_same(df, con, expected_sql.all_queries()[name])
