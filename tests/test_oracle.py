"""Every relational query equals its DuckDB statement, on the small extract and on the odd copy."""

import pytest

from cohortlens.plans import queries as Q
from cohortlens.plans.oracle import ORACLE_SQL
from tests.compare import assert_same, duck

FOLDERS = ("odd", "sf0.001")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, root, folder, name):
    path = f"{root}/{folder}"
    assert_same(getattr(Q, name)(spark, path), duck(path), ORACLE_SQL[name])
