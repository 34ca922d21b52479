"""Spark-native detection of unusual general-ledger postings.

The package nets debits against credits, builds a baseline per account over a
lookback window, flags postings that exceed their account mean by a configured
percentage, and keeps the findings, rollups, exports and alert digests around
that core.  Every operator is a function from DataFrames to a DataFrame; clocks
and thresholds are arguments, and only the functions in ``sources`` and
``plans`` write anything.
"""

from ledgerwatch.config import DEFAULTS, RunParams

__all__ = ["DEFAULTS", "RunParams"]
