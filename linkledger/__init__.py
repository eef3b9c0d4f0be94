"""linkledger: Spark-native term-mention graphs and sales reporting.

The library is a set of plain functions from DataFrames to DataFrames:

* ``functions`` -- column expressions (matching keys, journal cleaning, date
  parsing, line amounts);
* ``operators`` -- reusable relational building blocks (substring join,
  top-with-ties, constraint checks, change-log application, graph and
  similarity operators);
* ``sources`` -- readers and writers (CSV, JSON arrays, JSON Lines, Parquet
  tables, landed raw files);
* ``plans`` -- the end-to-end reports and jobs, each taking a table root;
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
