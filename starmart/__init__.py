"""starmart: a retail star-schema warehouse built on Spark DataFrames.

The package turns raw retail feeds (order lines in a current and a legacy
format, customer, product and ship-to place master data) into a star schema
of four dimensions and one fact table, checks its integrity, and answers
business questions over it.

Layout
------
``sources``    fixed schemas and readers for the raw feeds
``functions``  column expressions: money rounding, calendar parts, ID formats
``operators``  reusable table operations: first-wins deduplication, surrogate
               keys, dimension and fact loads, integrity checks, generators
``plans``      reports and analyses over the star
``streaming``  Structured Streaming versions of the fact load and live reports
``warehouse``  persistent, restart-safe loads into a folder of Parquet tables
``jobs``       one entry point per job, each taking ``(spark, source_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
