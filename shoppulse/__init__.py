"""Real-time shop analytics on Spark.

The package turns a shop app's raw inputs -- app-log requests, the decoded
startup and event topics, a database change feed and the order, user, product
and province tables -- into the serving tables and reports of a live
dashboard: daily active devices, enriched orders, coupon-abuse alerts, hourly
today-versus-yesterday series and sale-detail breakdowns.

Layout:

* ``functions`` -- column expressions (UTC day/hour, JSON validity, phone mask).
* ``sources``   -- readers and decoders of the input tables and topics.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks per domain.
* ``plans``     -- keyed tables, archives and the runnable reports and jobs,
  each a function of ``(spark, base_dir)``.
* ``streaming`` -- Structured Streaming jobs over the same operators.
* ``cli``       -- ``python -m shoppulse``: run a report, start or compact a stream.
"""

__all__ = ["config"]
