"""tidemark: market time-series research on Spark.

Bars, ticks and model scores for many symbols are turned into indicators,
labels, training datasets, model scores, trading signals, trade ledgers,
equity curves and strategy reports.  Every operator is a lazy
``DataFrame -> DataFrame`` function; jobs in :mod:`tidemark.plans` wire
operators to the input tables.
"""

__version__ = "0.1.0"
