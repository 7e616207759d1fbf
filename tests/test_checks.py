"""Constraint checks over every delivery's candidate rows agree with the plain-Python replay."""

import pytest

from feedvault import jobs
from tests.brute_replay import checks_per_delivery
from tests.compare import norm

JOBS = [jobs.check_primary_key, jobs.check_not_null, jobs.check_foreign_keys, jobs.check_domains]
_CACHE = {}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("which", range(4))
def test_checks(spark, data_root, scale, which):
    folder = f"{data_root}/{scale}"
    if folder not in _CACHE:
        _CACHE[folder] = checks_per_delivery(folder)
    want = sorted(norm(r) for r in _CACHE[folder][which])
    got = sorted(norm(tuple(r)) for r in JOBS[which](spark, folder).collect())
    assert got == want
