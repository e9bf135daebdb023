"""Readers and writers for the lake's raw, trusted and refined layers."""
