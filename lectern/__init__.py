"""lectern: a Spark-native talk catalog.

The package loads flat exports of talks, details, images, tags and
related-video links, assembles them into one nested document per talk, and
answers tag searches, watch-next lists, request logs, catalog audits and
graph analytics over that catalog. Every operator is a function from
DataFrames to DataFrames built from Spark's built-in expressions, so Catalyst
plans, prunes and pushes down the work; callers own the session.

Layout:

* ``sources``   - reading exports (Parquet and header CSV), storing and
                  reading document collections.
* ``functions`` - column expressions: view-count parsing, request decoding,
                  response encoding, client card defaults.
* ``operators`` - DataFrame-to-DataFrame building blocks (catalog build,
                  search, graph, audits, request answering, estimates).
* ``plans``     - whole jobs of ``(spark, data_dir)`` that read the tables and
                  return the result DataFrame.
* ``streaming`` - Structured Streaming versions of the request and refresh
                  jobs.

``python -m lectern --list`` lists the jobs; ``python -m lectern JOB DATA_DIR
OUT_PATH`` runs one and stores its result.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
