"""Sketched, streamed, iterated and segmented results against plain Python versions."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaignwatch.operators import journeys, spend_levels
from campaignwatch.operators.arrivals import tagged_sessions
from campaignwatch.plans import jobs
from campaignwatch.sources.schemas import RUN_REPORTS
from campaignwatch.sources.tables import read_table
from tests.builders import ad, deployment, event, tables, ts
from tests.compare import spark_rows
from tests.conftest import data_dir

DAY = dt.timedelta(days=1)
TAGS = ("source", "medium", "campaign")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_users_over_windows_are_near_the_exact_counts(spark, name):
    root = data_dir(name)
    seen = defaultdict(lambda: defaultdict(set))
    days = jobs.normalize_events(spark, root).where("source_date BETWEEN '2026-08-01' AND '2026-10-31'")
    for r in days.select("client_id", "source_date", "user_pseudo_id").distinct().collect():
        seen[r.client_id][r.source_date].add(r.user_pseudo_id)
    got = jobs.window_unique_users(spark, root).collect()
    assert len(got) == sum((max(d) - min(d)).days + 1 for d in seen.values())
    errors = []
    for r in got:
        for n in (1, 7, 28):
            exact = len(set().union(*(seen[r.client_id].get(r.source_date - i * DAY, set()) for i in range(n))))
            errors.append((abs(r[f"users_{n}d"] - exact) / max(exact, 1), abs(r[f"users_{n}d"] - exact)))
    assert np.mean([share <= 0.05 for share, _ in errors]) >= 0.95 and all(share <= 0.1 or off <= 1 for share, off in errors)


def missing_by_hand(rows):
    reported, latest = defaultdict(set), max(r.run_ts.date() for r in rows)
    for r in rows:
        if r.generated_at is not None:
            reported[r.client_id].add(r.run_ts.date())
    out = set()
    for client, days in reported.items():
        day = last = min(days)
        while day < latest:
            last = day if day in days else last
            if day not in days:
                out.add((client, day, last, (day - last).days))
            day += DAY
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_missing_reports_of_a_table(spark, name):
    got = [tuple(r) for r in jobs.missing_report_alerts(spark, data_dir(name)).collect()]
    assert set(got) == missing_by_hand(read_table(spark, data_dir(name), "run_reports").collect()) and len(set(got)) == len(got)


def credits_by_hand(sessions):
    """Removal effects from one equation system per removed channel."""
    paths, moves, out = defaultdict(list), defaultdict(lambda: defaultdict(float)), {}
    for s in sorted(sessions, key=lambda s: (s.started_at, s.session)):
        paths[s.user_pseudo_id].append((tuple(s[t] for t in TAGS), s.purchases > 0))
    for path in paths.values():
        at = "start"
        for i, (channel, won) in enumerate(path):
            moves[at][channel] += 1
            at = channel
            if won or i == len(path) - 1:
                moves[channel]["won" if won else "lost"] += 1
                at = "start"
    places = list(moves)

    def chance(removed):
        a, b = np.eye(len(places)), np.zeros(len(places))
        for i, place in enumerate(places):
            for to, n in moves[place].items():
                share = n / sum(moves[place].values())
                if to == "won":
                    b[i] += share
                elif to != "lost" and to != removed:
                    a[i, places.index(to)] -= share
        return np.linalg.solve(a, b)[places.index("start")]

    total = sum(s.purchases for s in sessions)
    if total:
        effects = {c: 1 - chance(c) / chance(None) for c in places if c != "start"}
        effects = {c: e if e >= 1e-9 else 0.0 for c, e in effects.items()}
        out = {c: (e, total * e / sum(effects.values())) for c, e in effects.items()}
    return out


@pytest.mark.parametrize("at_once", [3, 64])
def test_channel_credits_add_up_and_equal_solved_equations(spark, at_once):
    sessions = tagged_sessions(read_table(spark, data_dir("sf0.01"), "web_events"))
    by_client, got = defaultdict(list), defaultdict(dict)
    for s in sessions.collect():
        by_client[s.client_id].append(s)
    for r in journeys.channel_removal_effect(sessions, at_once).collect():
        got[r.client_id][tuple(r[t] for t in TAGS)] = (r.removal_effect, r.credited_purchases)
    for client, rows in by_client.items():
        want = credits_by_hand(rows)
        assert got[client].keys() == want.keys()
        assert np.allclose([got[client][c] for c in want], list(want.values()), atol=1e-9) if want else True
        assert abs(sum(c for _, c in got[client].values()) - sum(s.purchases for s in rows)) < 1e-6


def cut_by_hand(values, shortest):
    """The cheapest of all cuts into segments, tried one by one."""
    n = len(values)
    usual = max(median(abs(b - a) for a, b in zip(values, values[1:])), 1)
    options = []
    for k in range(n // shortest):
        for cuts in combinations(range(shortest, n), k):
            ends = [*cuts, n]
            parts = [values[a:b] for a, b in zip([0, *cuts], ends)]
            if min(map(len, parts)) >= shortest:
                options.append((round(sum(sum(abs(x - median(p)) for x in p) for p in parts) + len(parts) * 2 * usual * np.log(n), 6), len(parts), ends))
    return min(options)[2]


def test_segments_equal_the_cheapest_cut():
    rng = random.Random(2)
    for _ in range(60):
        values = [rng.choice((3, 10, 30)) + rng.randrange(4) for _ in range(rng.randrange(6, 13))]
        steps = sorted(values[:6]) + values[6:]
        assert spend_levels.segment_ends(steps, unit=1, shortest=3) == cut_by_hand(steps, 3)


def test_planted_steps_of_spend(spark):
    first = dt.date(2026, 8, 1)
    level = lambda i: 100.0 if i < 20 else 300.0 if i < 45 else 60.0
    rows = [ad("c", str(first + i * DAY), "google_ads", "Sale", "Sale", spend=level(i) + i % 3 + (900 if i == 10 else 0)) for i in range(70)]
    rows += [ad("few", str(first + i * DAY), "google_ads", "Sale", "Sale", spend=0.0) for i in range(3)]
    got = spend_levels.spend_change_points(tables(spark, ads=rows).ad_daily).collect()
    segments = [(r.segment, (r.start_date - first).days, r.days, r.median_spend) for r in got if r.client_id == "c"]
    assert segments == [(1, 0, 20, 101.0), (2, 20, 25, 301.0), (3, 45, 25, 61.0)]
    assert [r.change_pct is None for r in got] == [True, False, False, True] and [r.days for r in got if r.client_id == "few"] == [3]


def test_drift_is_found_in_values_and_not_in_volume(spark):
    first, rng, rows = dt.date(2026, 9, 1), random.Random(3), []
    for i in range(20):
        for _ in range(30 if i < 10 else 90):
            spend = rng.uniform(10, 20)
            rows.append(ad("same", str(first + i * DAY), "google_ads", "Sale", None, spend=spend))
            rows.append(ad("moved", str(first + i * DAY), "google_ads", "Sale", None, spend=spend * (1.0 if i < 10 else 1.2)))
    t = tables(spark, ads=rows, deployments=[deployment("same", window=10), deployment("moved", window=10)])
    got = {(r.client_id, r.measure): r for r in spend_levels.measure_drift_check(t.web_events, t.ad_daily, t.bookings, t.deployments).collect()}
    assert got["same", "spend"].passed and got["same", "clicks"].distance == 0 and not got["moved", "spend"].passed
    for client in ("same", "moved"):
        now = np.sort([r[10] for r in rows if r[0] == client and (r[1] - first).days >= 10])
        then = np.sort([r[10] for r in rows if r[0] == client and (r[1] - first).days < 10])
        points = np.r_[now, then]
        exact = np.abs(np.searchsorted(now, points, "right") / len(now) - np.searchsorted(then, points, "right") / len(then)).max()
        r = got[client, "spend"]
        assert (r.current_count, r.previous_count) == (900, 300) and abs(r.distance - exact) <= 0.02


def test_figures_as_known_on_any_day(spark):
    ads = read_table(spark, data_dir("odd"), "ad_daily")
    known = jobs.spend_as_known(spark, data_dir("odd"))
    for day in ("2026-10-28", "2026-11-02"):
        valid = known.where(f"valid_from <= '{day}' AND (valid_to IS NULL OR valid_to >= '{day}')").select("client_id", "source_date", "platform", "clicks")
        rows = ads.where(F.col("extracted_at") < F.lit(day).cast("timestamp") + F.expr("INTERVAL 1 DAY"))
        assert spark_rows(valid) == spark_rows(rows.groupBy("client_id", "source_date", "platform").agg(F.sum("clicks")))


def test_funnel_steps_in_order_and_in_time(spark):
    def session(sid, *steps):
        return [event("c", "2026-09-01", name, "1.1", sid)[:1] + (ts("2026-09-01") + dt.timedelta(minutes=m),) + event("c", "2026-09-01", name, "1.1", sid)[2:] for name, m in steps]

    v, a, b, p = journeys.STEPS
    events = [
        *[("20260901", *e[1:]) for e in session(1, (v, 0), (v, 50), (a, 70), (b, 75), (p, 80))],  # the later view is in time
        *[("20260901", *e[1:]) for e in session(2, (a, 0), (v, 5), (b, 6), (p, 7))],  # the cart comes before the view
        *[("20260901", *e[1:]) for e in session(3, (v, 0), (a, 30), (b, 61))],  # the checkout is a minute late
        *[("20260901", *e[1:]) for e in session(4, (v, 5), (a, 5), ("page_view", 6))],  # not strictly later
    ]
    got = journeys.session_funnel_steps(tables(spark, [*events, events[0]]).web_events).orderBy("step_number").collect()
    assert [(r.sessions, r.share_of_previous) for r in got] == [(4, 1.0), (2, 0.5), (1, 0.5), (1, 1.0)]
