"""Jobs without one exact answer (sketches, clusters, forecasts, streaks), checked by brute force."""

import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourglass.operators.attendance import SheetLayout, member_active_days
from hourglass.operators.timelog import kept_rows
from hourglass.plans import member_analytics as ma
from hourglass.plans import scoring
from hourglass.sources import tables
from tests.support import data_dir


@pytest.fixture(scope="module")
def path():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def kept(spark, path):
    return kept_rows(tables.time_log(spark, path), 2026).toPandas()


def test_approx_distinct_members_within_five_percent(spark, path, kept):
    exact = kept.groupby("month")["qai_id"].nunique()
    rows = kept.groupby("month").size()
    got = {r.month: r for r in ma.approx_distinct_members_per_month(spark, path).collect()}
    assert set(got) == set(exact.index)
    for m, n in exact.items():
        assert abs(got[m].members - n) <= 0.05 * n
        assert got[m].rows == rows[m]


def _exact_quantile(values, q):
    v = sorted(values)
    need = q * len(v)
    for i, x in enumerate(v, start=1):
        if i >= need:
            return x


def test_approx_quantiles_within_five_percent(spark, path, kept):
    got = {(r.resource_type, r.month): r for r in ma.approx_effective_hours_quantiles(spark, path).collect()}
    groups = kept.groupby(["resource_type", "month"])["effective_work_hour"]
    assert len(got) == groups.ngroups
    for key, values in groups:
        r = got[key]
        assert r.entries == len(values)
        for q, est in [(0.5, r.p50), (0.9, r.p90)]:
            exact = _exact_quantile(list(values), q)
            assert abs(est - exact) <= 0.05 * abs(exact) + 1e-9


def test_heavy_members(spark, path):
    log = tables.time_log(spark, path).select(F.btrim("qai_id").alias("id")).toPandas()
    ids = log["id"].str.strip()
    ids = ids[ids != ""]
    share = ids.value_counts() / len(ids)
    got = {r.qai_id: r.share for r in ma.approx_heavy_members(spark, path).collect()}
    for i, s in share.items():
        if s >= 0.01:
            assert i in got and abs(got[i] - s) <= 0.1 * s
        if s < 0.005:
            assert i not in got


def test_identity_clusters_match_union_find(spark):
    # The copy with repeated keys holds ids linked through shared names.
    path = data_dir("odd")
    df = tables.time_log(spark, path).select("qai_id", "full_name").toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_name = defaultdict(set)
    for qid, name in zip(df.qai_id, df.full_name):
        qid = (qid or "").strip()
        key = " ".join((name or "").lower().split())
        if qid and key:
            by_name[key].add(qid)
            find(qid)
    for members in by_name.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for q in parent:
        comps[find(q)].append(q)
    expected = {q: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for q in c}
    got = {r.qai_id: (r.cluster_id, r.cluster_size) for r in scoring.identity_clusters(spark, path).collect()}
    assert expected and got == expected


def test_forecast_beats_previous_month(spark, path, kept):
    hours = kept.groupby(["qai_id", kept["month"].map(lambda m: m.month)])["effective_work_hour"].sum()
    pred = {r.qai_id: r.predicted_hours for r in scoring.member_hours_forecast(spark, path).collect()}
    seen = kept[kept["month"].map(lambda m: m.month) <= 11].groupby("qai_id")["month"].nunique()
    assert set(pred) == set(seen[seen >= 3].index)

    def h(q, m):
        v = hours.get((q, m), 0.0)
        return 0.0 if (isinstance(v, float) and math.isnan(v)) else v

    model = sum(abs(pred[q] - h(q, 12)) for q in pred) / len(pred)
    naive = sum(abs(h(q, 11) - h(q, 12)) for q in pred) / len(pred)
    assert model <= naive


def test_streaks_match_brute_force(spark, path):
    sheet = tables.attendance_sheet(spark, path)
    days = member_active_days(sheet, SheetLayout.of(sheet)).toPandas()
    got = {r.qai_id: (r.active_days, r.longest_streak, r.streak_start) for r in ma.attendance_streaks(spark, path).collect()}
    for q, g in days.groupby("qai_id"):
        ds = sorted(g["day"])
        best, start, run, run_start = 0, None, 0, None
        prev = None
        for d in ds:
            run = run + 1 if prev is not None and (d - prev).days == 1 else 1
            run_start = run_start if run > 1 else d
            if run > best:
                best, start = run, run_start
            prev = d
        assert got[q] == (len(ds), best, start)
    assert all(v[1] == 0 and v[2] is None for k, v in got.items() if k not in set(days["qai_id"]))


def test_top_members_keep_ties(spark, path, kept):
    top = pd.DataFrame([r.asDict() for r in ma.top_members_by_effective_hours(spark, path, k=3).collect()])
    hours = kept.groupby(["month", "qai_id"])["effective_work_hour"].sum().fillna(0)
    assert set(top["month"]) == set(kept["month"])
    for month, g in top.groupby("month"):
        own = hours[month]
        assert set(g["qai_id"]) == set(own[own >= own.nlargest(3).min() - 1e-9].index)


def test_anomalies_flag_every_impossible_entry(spark, path, kept):
    flagged = scoring.anomalous_log_entries(spark, path).toPandas()
    assert (flagged["reasons"].map(len) > 0).all()
    negative = flagged[flagged["reasons"].map(lambda r: "negative" in r)]
    assert len(negative) == int((kept["effective_work_hour"] < 0).sum())
    over = flagged[flagged["reasons"].map(lambda r: "over_day" in r)]
    finite = kept["effective_work_hour"].map(lambda v: math.isfinite(v))
    assert len(over) == int(((kept["effective_work_hour"] > 24) & finite).sum())
    outliers = flagged[flagged["reasons"].map(lambda r: "outlier" in r)]
    assert (outliers["robust_z"].abs() > 3.5).all()
