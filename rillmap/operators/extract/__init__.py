"""Extract lineage from a crawl of the streaming platform.

Each module provides functions that query one aspect of the crawl, and an `observe_*` function that returns
the same results as node and edge observations for `assemble.build_graph`.
"""
