"""tillcast: table profiling and daily demand forecasting on Spark.

The package is organised by role:

* ``sources``   – reading the raw tables, CSV text and files, model storage.
* ``functions`` – column expressions (calendar parts, number parsing, rounding).
* ``operators`` – DataFrame -> DataFrame building blocks (rollups, features,
  profiles, metrics, the forest and the seasonal ARIMA).
* ``plans``     – complete jobs over a folder of tables, one function per job.
* ``streaming`` – the same jobs fed by Structured Streaming sources.
"""

__version__ = "0.1.0"
