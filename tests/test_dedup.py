"""Latest-row deduplication against a brute-force rule, on generated rows with nulls."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from layercake.operators.dedup import drop_null_keys, latest_per_key

T0 = dt.datetime(2017, 5, 1)
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]),
              st.one_of(st.none(), st.integers(0, 3).map(lambda h: T0 + dt.timedelta(hours=h))),
              st.sampled_from(["x", "y", "", None]),
              st.one_of(st.none(), st.integers(-2, 2))),
    max_size=12)


def _brute(rows):
    """Greatest (extracted_at, v, n) per key, nulls lowest, compared field by field."""
    def rank(r):
        return tuple((x is not None, x) if x is not None else (False, 0) for x in (r[1], r[2], r[3]))

    best = {}
    for r in rows:
        if r[0] is None:
            continue
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=repr)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_latest_row_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, extracted_at timestamp_ntz, v string, n int")
    got = latest_per_key(drop_null_keys(df, ["k"]), ["k"])
    assert got.columns == df.columns
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute(rows)
