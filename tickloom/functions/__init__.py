"""Reusable Spark SQL expression builders."""
