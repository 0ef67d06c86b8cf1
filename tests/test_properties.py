"""Property tests of the exact statistics against brute-force computations."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.functions.stats import exact_percentiles, most_frequent

VALUES = st.lists(st.one_of(st.none(), st.integers(-500, 500).map(lambda c: c / 100)),
                  min_size=0, max_size=40)


def brute_percentile(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    h = (len(xs) - 1) * p
    f = math.floor(h)
    lo, hi = xs[f], xs[min(f + 1, len(xs) - 1)]
    return lo + (hi - lo) * (h - f)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=VALUES, p=st.sampled_from([0.0, 0.01, 0.25, 0.5, 0.99, 1.0]))
def test_exact_percentile_matches_sorted_list(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values] or [(None,)], "x double")
    got = exact_percentiles(df, "x", [p], ["q"]).first().q
    want = brute_percentile(values, p)
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "B", "ä", "c "])),
                       min_size=1, max_size=30))
def test_mode_is_most_frequent_then_smallest(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = most_frequent(df, "x", "m").first().m
    present = [v for v in values if v is not None]
    if not present:
        assert got is None
        return
    top = max(present.count(v) for v in set(present))
    assert got == min(v for v in set(present) if present.count(v) == top)
