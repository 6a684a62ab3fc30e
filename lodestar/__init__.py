"""lodestar: a PySpark library for log, text, table, graph, ML and streaming jobs.

Every job is a plain function from DataFrames (or table folders) to a DataFrame,
built on the public DataFrame, SQL, ``spark.ml`` and Structured Streaming APIs.
Sub-packages:

* ``functions``  - column expressions (parsing, decoding, formatting)
* ``operators``  - reusable relational building blocks (keyed folds, cells, graphs,
  features, recommendations, ordering)
* ``sources``    - reading and writing files, JDBC databases, catalog tables and
  document folders
* ``plans``      - end-to-end batch jobs over the project's tables
* ``streaming``  - Structured Streaming jobs (word counts, state, windows,
  online models)
"""

__version__ = "0.1.0"
