"""tickerlens: market attention and mood from forum posts and news pages, on Spark.

The package counts stock-ticker mentions in forum post titles, checks them against
a broker's asset listing, stores daily counts, extracts dated headlines from landed
quote pages, scores them with a lexicon-and-rules sentiment method and answers the
dashboard's leaderboard, top-k and per-ticker series queries.  Every step is a
DataFrame transformation, so the work runs on Spark executors and scales with the
cluster.

Layout:

* ``sources``   - declared-schema readers for the landed tables, and the stores
                  (partitioned Parquet mention and sentiment stores, JDBC sink).
* ``functions`` - Column builders: ticker extraction, UTC dates, HTML cells,
                  sentiment scoring.
* ``operators`` - DataFrame-to-DataFrame steps: post de-duplication, mention
                  counting, listings, headline extraction, graph algorithms.
* ``plans``     - the jobs and reports, each with a ``run_*`` entry point that
                  takes ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the mention and headline jobs.
"""

__version__ = "0.1.0"
