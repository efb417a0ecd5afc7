"""Table operators: settings, web feed, feeds, periods, marts, checks, alerts."""
