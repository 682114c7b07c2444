"""Each job against its independent DuckDB SQL over the same tables."""

import os

import pytest

from invoicelens.oracle import ORACLE_SQL
from invoicelens.plans import jobs
from oracle_compare import compare, run_oracle

FOLDERS = ["odd", "sf0.001"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_oracle(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, base)
    rows = df.collect()
    cols, expected = run_oracle(ORACLE_SQL[name], base)
    assert compare(rows, df.columns, cols, expected) == []
