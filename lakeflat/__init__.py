"""lakeflat: a PySpark library for a weather data lake and a film catalogue.

The library is a set of plain functions from DataFrames to DataFrames:

* ``lakeflat.functions`` - column expressions (JSON cells, strict dates, unit conversion).
* ``lakeflat.operators`` - reusable blocks (ranking, pairing, graph search, latest-row picks).
* ``lakeflat.sources`` - readers and writers (CSV exports, JSON documents, the lake zones,
  the search-index bulk sink).
* ``lakeflat.plans`` - the analyses themselves, one function per result.
* ``lakeflat.streaming`` - Structured Streaming versions of the landing and monitoring jobs.
* ``lakeflat.jobs`` - runnable jobs: each takes a SparkSession and the folder that holds the
  input tables and returns the result DataFrame.
"""

__version__ = "0.1.0"
