"""Rillmap: data lineage for streaming platforms, implemented as Spark jobs."""

from rillmap.model import Graph

__all__ = ["Graph"]
