"""Scalar expression helpers. Each takes and returns Spark SQL expression strings, so rules can be stored as data."""
