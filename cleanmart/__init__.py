"""cleanmart: turn dirty timesheet extracts into a validated star schema on Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``sources``   reading raw tables and CSV deliveries, publishing and exporting tables
* ``functions`` column expressions (tolerant parsing, surrogate keys, safe ratios)
* ``operators`` generic cleaning, star-schema, check, contract and report operators
* ``plans``     the timesheet warehouse composed from those operators
* ``streaming`` the same staging and rollups over a stream of deliveries
* ``jobs``      one ``(spark, data_dir)`` entry point per published result
"""

__version__ = "0.1.0"
