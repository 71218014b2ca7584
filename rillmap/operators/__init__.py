"""DataFrame transformations that do not read from input paths or depend on the current time."""
