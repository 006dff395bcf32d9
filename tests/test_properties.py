"""Property tests on small generated tables: first-wins against a direct
Python replay, idempotent appends, and the unpivot cell count."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridlens.operators import observations as obs

DDL = ("batch_id long, line_no int, loaded_at timestamp, timestamp timestamp, country_code string, "
       "country_name string, region string, metric string, value double, unit string, source string, "
       "quality_flag string")

row = st.tuples(
    st.integers(0, 3),                              # batch
    st.integers(0, 2),                              # day of the observation
    st.sampled_from(["AAA", "BBB", None]),          # country
    st.sampled_from(["m1", "m2", None]),            # metric
    st.sampled_from(["s1", "s2", None]),            # source
    st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 5)),
)


def _frame(spark, rows):
    base = datetime(2024, 1, 1)
    data = [(b, i, base + timedelta(days=b), base + timedelta(days=d) if d < 2 else None, c, "n", "r", m, v, "u", s,
             None) for i, (b, d, c, m, s, v) in enumerate(rows)]
    return spark.createDataFrame(data, DDL)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_first_wins_matches_replay(spark, rows):
    df = _frame(spark, rows)
    got = sorted((r["batch_id"], r["line_no"]) for r in obs.stored_observations(obs.conform_observations(df)).collect())
    seen, want = set(), []
    landed = sorted(df.collect(), key=lambda r: (r["loaded_at"], r["batch_id"], r["line_no"]))
    for r in landed:
        if r["timestamp"] is None or r["country_code"] is None or r["metric"] is None:
            continue
        key = (r["timestamp"], r["country_code"], r["metric"], r["source"])
        if key not in seen:
            seen.add(key)
            want.append((r["batch_id"], r["line_no"]))
    assert got == sorted(want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=20))
def test_storing_twice_changes_nothing(spark, rows):
    df = obs.conform_observations(_frame(spark, rows))
    once = obs.stored_observations(df)
    twice = obs.stored_observations(once.unionByName(df))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


cell = st.one_of(st.none(), st.floats(0, 100, allow_nan=False))
