"""trialframe: wheat field-trial analytics on Apache Spark.

The package cleans, profiles and fuses plot, weather and soil tables, ranks
cultivars by yield stability, fits and evaluates yield and frost-damage models
with MLlib, searches grids of growing conditions for the best predicted yield,
and audits, prepares and scores image-segmentation datasets and their training
logs.

Layout:

* ``functions`` - column expressions shared by every operator (quoting, NaN
  handling, seeded hashes, lenient parsing) and per-image numpy kernels.
* ``sources``   - readers for the raw inputs (tables, weather station files,
  training logs, palettes) and the sinks that write results.
* ``operators`` - DataFrame-to-DataFrame operators and ``pyspark.ml`` helpers.
* ``plans``     - one function per analysis, taking ``(spark, root)`` where
  ``root`` is the folder holding the Parquet tables.
* ``streaming`` - incremental ingest of weather files as they arrive.
"""

__version__ = "0.1.0"
