"""campaignwatch: nightly marketing and operations reporting on Spark.

Raw web events, ad-platform and booking-system feeds are rolled up into a
daily web feed and four reporting marts (daily performance, reconciliation,
booking funnel and a KPI scorecard), checked for freshness, completeness and
spend anomalies, and kept as a run-report history from which alerts and
incidents are derived.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own expressions and works on all clients at once,
with ``client_id`` as part of every key.
"""

__version__ = "0.1.0"
