"""Jobs without a SQL statement, checked against plain-Python versions.

Sketch estimates against exact counts, the Markov and Shapley models
against direct computation, the chunked sessionizer and sequence helpers
against simple loops, and the feed loaders against Python's csv and json
modules.
"""

from __future__ import annotations

import csv
import datetime as dt
import itertools
import json
import math
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chanlens import jobs
from chanlens.operators.sequence import collapsed_path, with_previous
from chanlens.operators.sessions import sessionize
from chanlens.plans import attribution, behaviour
from compare import data_dir, same_rows

EV_SCHEMA = (
    "event_id string, timestamp timestamp_ntz, user_id bigint, event_type string, "
    "utm_channel string, utm_campaign_id string, revenue double"
)
DEAL_SCHEMA = (
    "deal_id string, user_id bigint, close_date timestamp_ntz, deal_value double, "
    "sales_rep string, lead_source string, is_open_deal boolean"
)


def t(day, hour=0, minute=0, second=0):
    return dt.datetime(2026, 1, day, hour, minute, second)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def events(spark, data_root, request):
    return jobs.int_web_events(spark, data_dir(request.param)).cache()


def test_approx_distinct_users_within_error(events):
    exact = {(r["day"], r["channel"]): r["active_users"] for r in behaviour.daily_active_users(events).collect()}
    est = behaviour.approx_distinct_users_daily(events).collect()
    assert len(est) == len(exact)
    within_2 = 0
    for r in est:
        e = exact[(r["day"], r["channel"])]
        assert 0 <= r["active_users_est"] <= r["events"]
        assert abs(r["active_users_est"] - e) <= 0.05 * e
        within_2 += abs(r["active_users_est"] - e) <= 0.02 * e
    assert within_2 >= 0.95 * len(est)


def test_approx_campaign_reach_within_error(events):
    base = events.where("user_id IS NOT NULL")
    exact_c = {r[0]: r[1] for r in base.groupBy("utm_campaign_id").agg(F.count_distinct("user_id")).collect()}
    exact_ch = {r[0]: r[1] for r in base.groupBy("utm_channel").agg(F.count_distinct("user_id")).collect()}
    for r in behaviour.approx_campaign_reach(events).collect():
        exact = exact_c[r["utm_campaign_id"]] if r["level"] == "campaign" else exact_ch[r["channel"]]
        tol = 2 if exact < 40 else 0.05 * exact
        assert abs(r["reach_est"] - exact) <= tol


def test_approx_quantiles_rank_error(events):
    rows = events.where("event_type = 'purchase' AND revenue IS NOT NULL").select("utm_channel", "revenue").collect()
    by_channel = defaultdict(list)
    for r in rows:
        by_channel[r[0]].append(r[1])
    for r in behaviour.approx_revenue_quantiles(events).collect():
        values = sorted(by_channel[r["channel"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in values
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - q * n) <= 0.01 * n + 1


def _brute_sessions(rows, gap=1800):
    by_user = defaultdict(list)
    for r in rows:
        by_user[r["user_id"]].append(r)
    out = []
    for user, evs in by_user.items():
        evs.sort(key=lambda r: (r["timestamp"], r["event_id"] is None, r["event_id"] or ""))
        idx, prev, cur = 0, None, None
        for r in evs:
            if prev is None or (r["timestamp"] - prev).total_seconds() > gap:
                idx += 1
                cur = {"user_id": user, "session_index": idx, "start": r["timestamp"], "n": 0, "channel": r["utm_channel"]}
                out.append(cur)
            cur["n"] += 1
            cur["end"] = r["timestamp"]
            prev = r["timestamp"]
    return sorted((s["user_id"], s["session_index"], s["start"], s["end"], s["n"], s["channel"]) for s in out)


def test_chunked_sessions_match_a_simple_loop(spark):
    # Made-up events: sessions across midnight, an exact 30-minute gap, equal
    # timestamps, a NULL event id and one very busy user.
    rows = [
        ("a1", t(1, 23, 50), 1, "page_view", "direct", None, None),
        ("a2", t(2, 0, 10), 1, "page_view", "organic", None, None),
        ("a3", t(2, 0, 40), 1, "signup", "organic", None, None),
        ("a4", t(2, 1, 11), 1, "purchase", "organic", None, 5.0),
        ("b1", t(3, 10), 2, "page_view", "google_ads", "GO", None),
        ("b2", t(3, 10), 2, "page_view", "direct", None, None),
        (None, t(3, 10), 2, "page_view", "organic", None, None),
    ]
    rows += [(f"h{i}", t(1) + dt.timedelta(minutes=20 * i), 7, "page_view", "direct", None, None) for i in range(300)]
    df = spark.createDataFrame(rows, EV_SCHEMA)
    got = sessionize(df, 1800, chunk_seconds=3600).select(
        "user_id", "session_index", "session_start", "session_end", "n_events", "entry_channel"
    )
    expected = _brute_sessions([r.asDict() for r in df.collect()])
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_previous_value_and_paths_across_chunks(spark):
    rows = [("g", t(1, h), f"e{h:02d}", ch) for h, ch in enumerate("AABBBACCA")]
    rows += [("h", t(5, 1), "x", "Z")]
    df = spark.createDataFrame(rows, "g string, ts timestamp_ntz, id string, v string")
    prev = with_previous(df, ["g"], "ts", "id", "v", chunk_seconds=7200)
    got = sorted((r["g"], r["id"], r["prev"]) for r in prev.collect())
    want = [("g", f"e{h:02d}", None if h == 0 else "AABBBACCA"[h - 1]) for h in range(9)] + [("h", "x", None)]
    assert got == sorted(want)
    paths = {r["g"]: r["path"] for r in collapsed_path(df, ["g"], "ts", "id", "v", chunk_seconds=7200).collect()}
    assert paths == {"g": ["A", "B", "A", "C", "A"], "h": ["Z"]}


def test_paths_of_very_long_journeys_take_time_in_proportion(spark):
    n = 150_000
    steps = spark.range(n).select(
        F.lit("g").alias("g"),
        (F.lit(t(1)).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id"))).alias("ts"),
        F.col("id").cast("string").alias("id"),
        F.when(F.col("id") % 3 == 2, "B").otherwise("A").alias("v"),
    )
    started = time.monotonic()
    path = collapsed_path(steps, ["g"], "ts", "id", "v").first()["path"]
    assert path == ["A", "B"] * (n // 3)
    assert time.monotonic() - started < 60


def _deals_and_events(spark):
    deals = [
        ("D1", 1, t(20), 100.0, "r", "s", False),
        ("D2", 2, t(20), 50.0, "r", "s", False),
        ("D3", 3, t(20), 30.0, "r", "s", False),
        ("D4", 4, t(20), 10.0, "r", "s", True),
    ]
    events = [
        ("e1", t(10), 1, "page_view", "google_ads", None, None),
        ("e2", t(12), 1, "page_view", "organic", None, None),
        ("e3", t(15), 1, "page_view", "google_ads", None, None),
        ("e4", t(18), 2, "page_view", "organic", None, None),
        ("e5", t(19), 2, "page_view", "direct", None, None),
        ("e6", t(5), 5, "page_view", "google_ads", None, None),
        ("e7", t(6), 5, "page_view", "direct", None, None),
        ("e8", t(7), 6, "page_view", "organic", None, None),
    ]
    return spark.createDataFrame(deals, DEAL_SCHEMA), spark.createDataFrame(events, EV_SCHEMA)


def _chain_probability(transitions, removed=None):
    counts = Counter(transitions)
    out = Counter()
    for (a, _), n in counts.items():
        out[a] += n
    states = sorted({a for a, _ in counts} | {b for _, b in counts})
    prob = {s: 0.0 for s in states}
    prob["conv"] = 1.0
    for _ in range(2000):
        for s in states:
            if s in ("conv", "null") or s == removed:
                continue
            prob[s] = sum(
                n / out[s] * (0.0 if b == removed else prob[b]) for (a, b), n in counts.items() if a == s
            )
    return prob["start"]


def test_markov_matches_direct_iteration(spark):
    deals, events = _deals_and_events(spark)
    journeys = [
        (["google_ads", "organic", "google_ads"], "conv"),
        (["organic", "direct"], "conv"),
        (["google_ads", "direct"], "null"),
        (["organic"], "null"),
    ]
    transitions = []
    for path, end in journeys:
        states = ["start", *path, end]
        transitions += list(zip(states, states[1:]))
    base = _chain_probability(transitions)
    effects = {c: 1 - _chain_probability(transitions, c) / base for c in ("google_ads", "organic", "direct")}
    total = sum(effects.values())
    got = {r["channel"]: r for r in attribution.markov(spark, deals, events).collect()}
    for c, e in effects.items():
        assert math.isclose(got[c]["removal_effect"], e, abs_tol=1e-9)
        assert math.isclose(got[c]["conversions"], 2 * e / total, abs_tol=1e-9)
        assert math.isclose(got[c]["attributed_value"], 150 * e / total, abs_tol=1e-6)


def test_shapley_matches_permutations(spark):
    deals, events = _deals_and_events(spark)
    sets = {"D1": ({"google_ads", "organic"}, 100.0), "D2": ({"organic", "direct"}, 50.0)}
    players = sorted(set().union(*[s for s, _ in sets.values()]))

    def v(coalition, weight):
        return sum((w if weight else 1.0) for s, w in sets.values() if s <= coalition)

    perms = list(itertools.permutations(players))
    expected = {}
    for p in players:
        conv = val = 0.0
        for order in perms:
            before = set(order[: order.index(p)])
            conv += v(before | {p}, False) - v(before, False)
            val += v(before | {p}, True) - v(before, True)
        expected[p] = (conv / len(perms), val / len(perms))
    got = {r["channel"]: (r["conversions"], r["attributed_value"]) for r in attribution.shapley(deals, events).collect()}
    assert got.keys() == expected.keys()
    for c in got:
        assert np.allclose(got[c], expected[c])


def _python_csv_rows(lines_by_file, fields):
    names = [n for n, _, _ in fields]
    out, bad = [], 0
    for fname, lines in lines_by_file.items():
        header = next(csv.reader([lines[1]]))
        for no, line in sorted(lines.items()):
            if no == 1 or line == "":
                continue
            vals = next(csv.reader([line]))
            if len(vals) != len(header) or line.count('"') % 2:
                bad += 1
                continue
            rec = dict(zip(header, vals))
            row, ok = [fname, no], True
            for name, dtype, pattern in fields:
                text = rec[name]
                if text == "":
                    row.append(None)
                    continue
                if pattern and not re.match(pattern, text):
                    ok = False
                    break
                if dtype == "double":
                    row.append(float(text))
                elif dtype == "bigint":
                    row.append(int(text))
                elif dtype == "date":
                    row.append(dt.date.fromisoformat(text))
                elif dtype == "timestamp_ntz":
                    row.append(dt.datetime.fromisoformat(text.replace(" ", "T")))
                else:
                    row.append(text)
            if ok:
                out.append(tuple(row))
            else:
                bad += 1
    return out, bad, names


def test_exports_round_trip(spark, data_root):
    root = data_dir("odd")
    for job, source in ((jobs.export_ad_spend_csv, jobs.int_ad_spend), (jobs.export_web_events_jsonl, jobs.int_web_events)):
        back = job(spark, root)
        orig = source(spark, root)
        assert back.schema.simpleString() == orig.schema.simpleString()
        assert same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in orig.collect()]) is None
