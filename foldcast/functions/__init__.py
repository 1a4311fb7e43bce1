"""Spark SQL expression builders. They return SQL strings, which keeps wide projections cheap to plan."""
