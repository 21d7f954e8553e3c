"""Disruption-risk scoring and hold decisions for crew sequences, as Spark jobs.

The package turns raw sequence records into a clean, time-ordered modeling table,
fits and evaluates classifiers with Spark ML, prices candidate hold times for every
scored sequence and summarises the resulting policies.  Every operator is a
``DataFrame -> DataFrame`` function or a ``Column`` builder, so the work runs on the
cluster and only fitted statistics and bucket boundaries reach the Spark driver.

Layout:

* ``holdwise.functions`` – column expressions (cleaning, features, cost formulas).
* ``holdwise.sources``   – table readers, the raw extract-line parser and the sinks.
* ``holdwise.operators`` – table-level operators (dedupe, prepare, ordering, metrics,
  encoding, models, decision policies, reports).
* ``holdwise.plans``     – the named jobs, one function per job taking
  ``(spark, base_dir)``.
* ``holdwise.streaming`` – incremental versions of the ingest, upsert and scoring jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
