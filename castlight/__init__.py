"""castlight: batch and streaming analytics for a film-ratings service on Spark.

The library is a set of functions over DataFrames. Callers own the
SparkSession; every path, column and threshold is a parameter.

Subpackages:

* ``sources``   -- readers and writers: declared-schema tables, delimited and
  quoted text, JDBC, GeoJSON, stored result tables.
* ``functions`` -- column expressions: money parsing, title cleaning,
  tokenising, WKT to GeoJSON, report formatting.
* ``operators`` -- DataFrame operators: aggregation and ranking, rating
  clean-up, item similarity, graph traversal, sketches, geometry export.
* ``plans``     -- end-to-end jobs that read a folder of tables and return
  one DataFrame each.
* ``streaming`` -- Structured Streaming jobs over arriving ratings and
  purchases.
"""

__version__ = "0.1.0"
