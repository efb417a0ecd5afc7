"""A replayed night equals the checks of a run that only has the rows landed by then."""

import datetime as dt

import pytest

from campaignwatch.operators.web import DEFAULT_START
from campaignwatch.plans.backtest import COUNTS, Nights, nightly_backtest, nightly_feeds

DAY = dt.timedelta(days=1)


def test_feed_steps_are_summed_before_they_are_repeated_for_each_night(spark):
    # Made-up steps: two before the first night, one within, one after the last.
    day = dt.date(2026, 9, 1)
    steps = spark.createDataFrame([("c", day, "s", "m", "x", day + n * DAY, n, 1, None, 0, 0, None) for n in (1, 2, 5, 9)],
                                  "client_id string, source_date date, source string, medium string, campaign string, night date, "
                                  + ", ".join(f"{c} long" for c in COUNTS) + ", revenue decimal(38,6)")
    feed = nightly_feeds(steps, Nights(day + 3 * DAY, day + 6 * DAY))
    assert sorted((r.client_id, r.sessions, r.users, r.new_users, r.purchase_revenue) for r in feed.collect()) == [
        ("2026-09-04/c", 3, 2, 0, 0.0), ("2026-09-05/c", 3, 2, 0, 0.0), ("2026-09-06/c", 8, 3, 0, 0.0), ("2026-09-07/c", 8, 3, 0, 0.0)]
    plan = feed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Window")
