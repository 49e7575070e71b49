"""wreckon: traffic-accident analytics on Apache Spark.

The landed accident feed (one row per delivery, with re-deliveries and corrections) is
prepared into an incident table (``plans.prepare``), from which the reports are built:
county rates and ranks (``plans.rates``), breakdowns by road feature, severity, weather,
hour, month, city and street (``plans.conditions``), time profiles (``plans.temporal``),
population views (``plans.demographics``), map tables (``plans.spatial``), feed quality
checks (``plans.quality``), search paging (``plans.browse``) and a severity model
(``plans.model``). ``plans.maintenance`` and ``streaming.incident_stream`` keep a stored
incident table current. Every report has a ``*_job(spark, folder)`` function; run one
with ``python -m wreckon <report> --data <folder>``.
"""

__version__ = "0.1.0"
