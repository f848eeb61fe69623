"""tessera: distributed tabular analytics and predictive modelling on Spark.

The library turns raw event logs into typed tables, history features, trained
models and reports, entirely as Spark DataFrame jobs:

* ``tessera.sources``   -- readers that validate raw files into typed tables and
  quarantine rows that fail validation, plus file sinks.
* ``tessera.functions`` -- reusable column expressions (lenient parsing, safe
  ratios, weekday flags, text cleaning and tokenising).
* ``tessera.operators`` -- DataFrame-to-DataFrame operators: profiling, ordering,
  splits, metrics, encoders, hand-grown trees, selection, ensembles, clustering.
* ``tessera.plans``     -- end-to-end jobs over named tables (coupon redemption,
  ad conversion, parcel volume, contact profiles).
* ``tessera.streaming`` -- Structured Streaming versions of the ingest and
  running-count jobs.
"""

__version__ = "0.1.0"
