"""Coverage-span jobs against their reference SQL."""

from __future__ import annotations

import pytest

from lodestone.plans import coverage
from tests.oracle import assert_same_rows

CASES = [
    ("eligibility_previous_end", coverage.ELIGIBILITY_PREVIOUS_END_SQL),
    ("eligibility_continuous_members", coverage.ELIGIBILITY_CONTINUOUS_MEMBERS_SQL),
    ("sponsor_yearly_coverage", coverage.SPONSOR_YEARLY_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(coverage, name)(spark, data_dir), sql, data_dir)
