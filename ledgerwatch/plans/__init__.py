"""Composite jobs: detection run, restart, table setup, alert step, smoke check."""
