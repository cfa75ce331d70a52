"""Each query with reference SQL must return the same rows as DuckDB over the same tables."""

import pytest

from roadrisk.plans import queries
from roadrisk.plans.oracle_sql import ORACLE_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    df = getattr(queries, name)(spark, base)
    assert_same_rows(df, base, ORACLE_SQL[name])
