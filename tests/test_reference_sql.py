"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from feedvault import jobs
from tests.compare import duck, same_rows

CASES = sorted(jobs.reference_sql())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    cols, rows = duck(data_dir, jobs.reference_sql()[name])
    df = getattr(jobs, name)(spark, data_dir)
    assert sorted(df.columns) == sorted(cols)
    ok, diff = same_rows(df, cols, rows)
    assert ok, diff
