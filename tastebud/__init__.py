"""tastebud: business-review analytics and recommendation jobs on Spark DataFrames.

Layout:

* ``sources``   -- readers and writers: raw JSON dumps, rating text/CSV files,
  topic envelopes, landed API responses.
* ``functions`` -- column expressions shared by every job (JSON field typing,
  city keys, text normalization, the food-category rule).
* ``operators`` -- DataFrame -> DataFrame building blocks (ETL joins, dense
  indexes, item similarity, factorization, sentiment, graph, keyed tables).
* ``plans``     -- named analyses that read a folder of tables and compose
  operators; each takes ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming jobs over topic messages.
"""

__version__ = "0.1.0"
