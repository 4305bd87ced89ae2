"""ledgerlens: fraud detection, anti-money-laundering monitoring and link analysis on Spark.

Operators are plain functions from DataFrames to DataFrames.  ``sources`` reads
and cleans the input tables, ``functions`` holds reusable Column builders
(signals, scores), ``operators`` the analyses, ``plans`` the end-to-end jobs
that read a folder of tables, and ``streaming`` the Structured Streaming jobs.
"""

__version__ = "0.1.0"
