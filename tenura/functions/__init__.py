"""Scalar helpers that take and return Spark SQL expression strings.

The export has 34 columns, and expression strings need only one JVM call per column.
"""
