"""Every report that has reference SQL gives the same rows as that SQL."""

from __future__ import annotations

import pytest

from conftest import data_dir, duckdb_rows, normalized, spark_rows
from paysift import queries
from paysift.reference_sql import reference_queries

CASES = sorted(reference_queries().items())

# Report names that are other names for the same report function.
ALIASES = {"join_transactions_mcc": "transactions_with_category",
           "join_transactions_users": "transactions_with_customer"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, name, sql, scale):
    root = data_dir(scale)
    s_cols, s_rows = spark_rows(getattr(queries, ALIASES.get(name, name))(spark, root))
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols
    got, want = normalized(s_rows), normalized(d_rows)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
