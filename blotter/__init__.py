"""blotter: batch and streaming analytics on geolocated police incident records, on Spark.

The library turns two raw incident extracts and three text lookups (reverse geocoding,
ZIP income, police stations) into typed tables, and answers questions about them: busiest
months, parts of the day, victim demographics in rich and poor areas, distances to the
assigned or the nearest station, data quality, and more.

Layout:

* ``blotter.sources``   reading raw extracts and lookups, typing them, writing tables safely
* ``blotter.functions`` column expressions (date parsing, day segments, labels, haversine)
* ``blotter.operators`` reusable DataFrame operators (deduplication, ranking, joins, nearest
  site, sketches, clustering, site selection)
* ``blotter.plans``     the analyses; each takes DataFrames and returns a DataFrame, and has a
  ``run_*`` companion taking ``(spark, folder)`` that reads the raw tables from ``folder``
* ``blotter.streaming`` incremental versions of the incident table and its counts
"""

__version__ = "0.1.0"
