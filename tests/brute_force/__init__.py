"""Brute-force reference implementations of the queries over lists of dicts. Nothing here imports the library.

A function decorated with `@answers` takes an `Estate` and yields the expected rows for the query of the same name.
"""

from tests.brute_force import (
    catalogs,
    changes,
    crawl,
    events,
    files,
    graph,
    publication,
)
from tests.brute_force.estate import ANSWERS, Estate

__all__ = [
    "ANSWERS",
    "Estate",
    "catalogs",
    "changes",
    "crawl",
    "events",
    "files",
    "graph",
    "publication",
]
