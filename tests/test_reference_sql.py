"""Every query with reference SQL returns the same rows as that SQL in DuckDB,
doubles included to the last bit."""

import pytest

from marketlens import queries, sql
from tests import compare
from tests.conftest import duck

NAMES = sql.available()


def _check(spark, data_dir, name):
    got = compare.rows_of([tuple(r) for r in getattr(queries, name)(spark, data_dir).collect()])
    want = compare.rows_of(duck(data_dir).sql(sql.reference_sql(name)).fetchall())
    problems = compare.diff_multisets(got, want, tolerance=0)
    assert not problems, f"{name}: {problems}"


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd, name):
    _check(spark, odd, name)
