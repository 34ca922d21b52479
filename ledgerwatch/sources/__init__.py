"""Readers with declared schemas, and the sinks: findings table, CSV, JDBC."""
