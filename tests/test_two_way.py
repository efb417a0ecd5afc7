"""Allocation with two sets of totals, against plain fitting and an enumeration of all whole-number tables."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from campaignwatch.operators import marts as M
from campaignwatch.operators.two_way import allocate_conversions_two_way, fit_totals, round_to_totals
from campaignwatch.plans import jobs
from tests.builders import ad, event, tables
from tests.conftest import data_dir


def totals(cells, values, axis):
    sums = defaultdict(float)
    for cell, value in zip(cells, values):
        sums[cell[axis]] += value
    return sums


def plain_fit(cells, weights, wanted, rounds=3000):
    values = [float(w) for w in weights]
    for _ in range(rounds):
        for axis in (1, 0):
            sums = totals(cells, values, axis)
            values = [v * wanted[axis][c[axis]] / sums[c[axis]] if sums[c[axis]] else 0.0 for c, v in zip(cells, values)]
    return values


def fitted_and_rounded(cells, weights, reported):
    rows, columns = np.array(cells).T
    row_totals, column_totals = (np.bincount(x, reported).astype(int) for x in (rows, columns))
    fitted = fit_totals(np.array(weights), rows, columns, row_totals, column_totals)
    return fitted, round_to_totals(fitted, rows, columns, row_totals, column_totals), (row_totals, column_totals)


def test_fit_and_rounding_against_plain_versions():
    cells = [(0, 0), (0, 1), (1, 0), (1, 1), (1, 2), (2, 2), (2, 0)]
    weights, reported = [4, 1, 2, 2, 3, 1, 5], [1, 2, 0, 3, 1, 2, 2]
    fitted, rounded, wanted = fitted_and_rounded(cells, weights, reported)
    assert fitted == pytest.approx(plain_fit(cells, weights, wanted), abs=1e-6)
    near = [t for t in product(*[sorted({int(np.floor(f)), int(np.ceil(f))}) for f in fitted])
            if all(totals(cells, t, axis)[i] == n for axis in (0, 1) for i, n in enumerate(wanted[axis]))]
    assert near and tuple(rounded) in near


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.tuples(st.integers(0, 4), st.integers(0, 4)), st.tuples(st.integers(1, 50), st.integers(0, 9)), min_size=1))
def test_both_totals_hold_on_any_table(table):
    # Unused numbers are closed up, as rows and columns are counted without gaps.
    rows, columns = (sorted({c[axis] for c in table}) for axis in (0, 1))
    cells = [(rows.index(r), columns.index(c)) for r, c in table]
    weights, reported = zip(*table.values())
    fitted, rounded, wanted = fitted_and_rounded(cells, weights, reported)
    assert min(rounded) >= 0
    for axis in (0, 1):
        assert [totals(cells, rounded, axis)[i] for i in range(len(wanted[axis]))] == list(wanted[axis])
    if np.abs(np.bincount([c for _, c in cells], fitted) - wanted[1]).max() < 1e-8:
        assert np.abs(rounded - fitted).max() < 1 + 1e-5


def test_conversions_follow_purchases(spark):
    # Platform: 4 for "Shoes" on the first day, 4 for "Hats" on the second; purchases lie the other way round.
    days = ("2026-09-01", "2026-09-02")
    ads = [ad("c", day, "google_ads", name, name, conv=4 if name == first else 0)
           for day, first in zip(days, ("Shoes", "Hats")) for name in ("Shoes", "Hats")]
    ads += [ad("c", "2026-10-01", "google_ads", "Shoes", "Shoes", conv=3), ad("c", "2026-10-01", "google_ads", "Lost", "nowhere", conv=9),
            ad("d", days[0], "google_ads", None, "Shoes", conv=None)]
    buys = [(days[0], "Hats"), (days[1], "Shoes")]
    events = [event("c", day, "purchase", f"{n}.1", n, campaign=name, revenue=1.0) for day, name in buys for n in range(1, 10)]
    events += [event(c, day, "page_view", "1.1", 50, campaign=name) for c in "cd" for day in (*days, "2026-10-01") for name in ("Shoes", "Hats", "shoes")]
    given = tables(spark, events, ads)
    from campaignwatch.operators.web import web_daily

    pairs = M.match_campaigns(M.ad_campaign_daily(given.ad_daily), M.web_campaign_groups(web_daily(given.web_events, None, None)))
    got = allocate_conversions_two_way(pairs).collect()
    assert "nowhere" not in {r.matched_ga4_campaign for r in got}
    per = defaultdict(int)
    for r in got:
        per[r.client_id, str(r.date), r.campaign_name] += r.allocated
    assert per["c", days[0], "Hats"] == per["c", days[1], "Shoes"] >= 3
    assert per["c", days[0], "Hats"] + per["c", days[0], "Shoes"] == 4 == per["c", days[0], "Shoes"] + per["c", days[1], "Shoes"]
    assert per["c", "2026-10-01", "Shoes"] == 3 and per["d", days[0], None] == 0
    assert allocate_conversions_two_way(pairs.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_totals_of_the_platforms_are_kept(spark, name):
    root = data_dir(name)
    got = jobs.allocate_conversions_two_way(spark, root).collect()
    reported, allocated, once = defaultdict(int), defaultdict(int), set()
    for r in got:
        campaign = (r.campaign_name, r.matched_ga4_campaign)
        groups = [(r.client_id, r.platform, r.date), (r.client_id, r.platform, r.date.replace(day=1), campaign)]
        for g in groups:
            allocated[g] += r.allocated
            reported[g] += 0 if (r.client_id, r.platform, r.date, campaign) in once else r.reported
        once.add((r.client_id, r.platform, r.date, campaign))
    assert got and allocated == reported
    assert any(r.allocated != r.reported for r in got)
