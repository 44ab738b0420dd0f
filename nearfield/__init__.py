"""nearfield: exact nearest-neighbour price estimation as Spark DataFrame jobs.

The package turns raw, comma-separated vehicle listing lines into typed
records, scales their features, makes reproducible hold-out splits, runs an
exact distributed k-nearest-neighbour join and scores the predictions.

Layout:

* ``sources``   - table readers, the quote-aware line splitter and CSV sinks
* ``functions`` - column-expression builders (parsing, hashing, distances)
* ``operators`` - DataFrame-to-DataFrame operators (cleaning, scaling,
  splitting, neighbour joins, predictors, statistics, metrics)
* ``plans``     - whole jobs that read tables from a folder and compose the
  operators; every job is a function of ``(spark, data_dir)``
* ``streaming`` - Structured Streaming versions of ingestion and scoring
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
