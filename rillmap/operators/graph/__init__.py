"""Operators for maintaining and querying the graph."""
