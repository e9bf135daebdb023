"""Reusable distributed operators built from Spark DataFrame primitives."""
