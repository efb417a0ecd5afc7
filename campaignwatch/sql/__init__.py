"""Reference SQL (DuckDB dialect) stating what the reporting queries return.

Each statement reads the input tables registered as views under their own
names (``web_events``, ``ad_daily``, ``bookings``, ``deployments``,
``run_reports``) and is an independent statement of a query's result, used
by the tests to check the Spark plans.  ``reference_sql()`` maps query names
to statements.
"""

from campaignwatch.sql.reference import reference_sql

__all__ = ["reference_sql"]
