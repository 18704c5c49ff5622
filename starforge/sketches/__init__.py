"""Approximate aggregations and sampling that need only a bounded summary of the largest table."""
