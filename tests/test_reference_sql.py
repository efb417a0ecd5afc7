"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from campaignwatch.plans import jobs
from campaignwatch.sql import reference_sql
from tests.compare import diff, duckdb_connection
from tests.conftest import data_dir

NAMES = sorted(reference_sql())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = data_dir(request.param)
    return root, duckdb_connection(root)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, tables, name):
    root, con = tables
    problem = diff(getattr(jobs, name)(spark, root), con, reference_sql()[name])
    assert problem is None, problem
