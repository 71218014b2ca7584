"""Readers for landing tables and documents, and writers for results."""
