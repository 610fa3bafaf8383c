"""Versioned account table: every function against a plain Python replay of the merges.

The feed is made up for the test: repeats within a batch, exact repeated rows, null
status and name, case variants and accounts that skip batches.
"""

from __future__ import annotations

import datetime as dt

import pytest

from layercake.operators.history import UnknownVersionError
from layercake.plans import accounts
from layercake.sources import landing

T0 = dt.datetime(2017, 1, 1)


def _feed_rows():
    r = []
    add = lambda a, n, s, b, h: r.append((a, n, s, b, T0 + dt.timedelta(days=7 * b, hours=h)))
    add(1, "Ana", "active", 0, 1); add(2, "Bia", "active", 0, 2); add(3, "Caio", None, 0, 3)
    add(1, "Ana", "inactive", 1, 1); add(1, "Ana", "Active", 1, 1); add(4, None, "active", 1, 4)
    add(2, "Bia", "active", 2, 2); add(2, "Bia", "active", 2, 2); add(5, "Davi", "suspended", 2, 1)
    add(5, "Davi", "canceled", 2, 5); add(3, "Caio", "active", 3, 1); add(1, None, None, 3, 2)
    return r


def _replay(rows):
    """Versions by applying each batch's kept row per account, in batch order."""
    versions, table = {}, {}
    for b in sorted({x[3] for x in rows}):
        batch = {}
        for a, n, s, bb, t in rows:
            if bb != b:
                continue
            key = (t, s is not None, s or "", n is not None, n or "")
            if a not in batch or key > batch[a][0]:
                batch[a] = (key, (a, n, s))
        for a, (_, row) in batch.items():
            table[a] = row
        versions[b] = dict(table)
    return versions


@pytest.fixture(scope="module")
def feed(spark):
    return spark.createDataFrame(_feed_rows(), landing.ACCOUNT_STATUS_FEED)


@pytest.fixture(scope="module")
def hist(spark, feed, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("accounts") / "history")
    accounts.commit_batches(feed, path)
    return accounts.read_history(spark, path)


def test_every_version_matches_replay(hist):
    versions = _replay(_feed_rows())
    for v, table in versions.items():
        got = sorted(tuple(r) for r in accounts.as_of(hist, v).collect())
        assert got == sorted(table.values(), key=lambda t: t[0]), v
    assert sorted(tuple(r) for r in accounts.current(hist).collect()) == sorted(versions[3].values())


def test_unknown_versions_raise(hist):
    for v in (-1, 4):
        with pytest.raises(UnknownVersionError):
            accounts.as_of(hist, v)


def test_earlier_version_is_unchanged_by_later_commits(spark, feed, tmp_path):
    path = str(tmp_path / "h")
    early = feed.where("batch_no <= 1")
    accounts.commit_batches(early, path)
    before = sorted(tuple(r) for r in accounts.as_of(accounts.read_history(spark, path), 1).collect())
    accounts.commit_batches(feed.where("batch_no > 1"), path)
    after = sorted(tuple(r) for r in accounts.as_of(accounts.read_history(spark, path), 1).collect())
    assert before == after


def test_diff_summary_and_violations(spark, feed, hist):
    versions = _replay(_feed_rows())
    diff = {r["account_id"]: r for r in accounts.version_diff(hist, 1, 3).collect()}
    a, b = versions[1], versions[3]
    want = {k for k in b if k not in a or a[k] != b[k]}
    assert set(diff) == want
    assert all(diff[k]["change"] == ("inserted" if k not in a else "updated") for k in want)

    summary = {r["batch_no"]: r for r in accounts.merge_summary(feed).collect()}
    rows = _feed_rows()
    for bno in versions:
        prev = versions.get(bno - 1, {})
        ids = {x[0] for x in rows if x[3] == bno}
        s = summary[bno]
        assert s["source_rows"] == sum(1 for x in rows if x[3] == bno)
        assert (s["merged_rows"], s["updated"]) == (len(ids), len(ids & set(prev)))
        assert (s["untouched"], s["total_after"]) == (len(set(prev) - ids), len(versions[bno]))

    bad = sorted(tuple(r) for r in accounts.cardinality_violations(feed).collect())
    assert bad == [(1, 1, 2), (2, 2, 2)]


def test_committing_a_version_again_replaces_it(spark, folder):
    from layercake.operators import history

    for name in ("old", "new"):
        history.commit(spark.createDataFrame([(1, name)], "id int, name string"), 3, f"{folder}/h")
    assert [r.name for r in spark.read.parquet(f"{folder}/h").collect()] == ["new"]
