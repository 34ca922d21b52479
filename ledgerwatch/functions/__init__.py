"""Column expressions: netting, lookback bounds, exact flag test, formats."""
