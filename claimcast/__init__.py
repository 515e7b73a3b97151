"""claimcast: warranty-claim analytics on Spark.

The package turns a warranty claims table into the results a warranty team
works with: cleaned current claims, derived features and look-ahead labels,
a class-weighted boosted-tree model that ranks vehicles by their risk of
another claim, monthly cost forecasts per product line with prediction
intervals and backtests, and summary tables for reporting.

Layout
------
``sources``      readers for the claims tables, dealer workbook rows and saved results
``functions``    column expressions: lenient parsing, scrubbing, derived features, labels text
``operators``    DataFrame -> DataFrame building blocks (current rows, labels, ranks, metrics, series)
``ml``           fitted preprocessing stages and the risk model
``forecasting``  per-series forecasting models run as grouped Spark jobs
``streaming``    Structured Streaming versions of the ingest and monitoring jobs
``plans``        the named jobs: each reads tables from a folder and returns a DataFrame
"""

__version__ = "0.1.0"
