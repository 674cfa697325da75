"""Each job with a DuckDB statement of its result equals it, as a bag of rows."""

import os

import pytest

from compare import diff
from shelfcheck.plans import queries
from shelfcheck.plans.reference_sql import BY_QUERY


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    result = getattr(queries, name)(spark, base)
    problem = diff(result, base, BY_QUERY[name])
    assert problem is None, problem
