"""Spark analytics for a pre-booked ride service.

The package turns raw booking extracts into a clean ride table, reports how
bookings and cancellations unfold over time, place and rider, builds
point-in-time features, trains late-cancellation and demand models, and scores
new days as they arrive. Everything is expressed with Spark DataFrames, MLlib
and Structured Streaming so the same code runs on a laptop and on a cluster.

Layout:

* ``functions`` - column expressions (time parsing, calendar parts, ZIP and
  distance, labels, risk bands).
* ``sources`` - readers and writers of extract tables, boundaries and staged
  tables.
* ``operators`` - DataFrame-to-DataFrame building blocks (cleaning, reports,
  windows, text, models, evaluation).
* ``plans`` - named end-to-end queries taking ``(spark, data_dir)``.
* ``streaming`` - incremental ingestion and scoring jobs.
"""

__version__ = "0.1.0"
