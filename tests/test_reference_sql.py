"""Every job with reference SQL returns exactly the reference rows, on the regular
sample and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from creasework import jobs
from creasework.reference import reference_sql
from tests.compare import assert_same_rows
from tests.conftest import scale

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, name, sql, folder_name):
    folder = scale(folder_name)
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, sql)
