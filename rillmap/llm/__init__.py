"""Operators that prepare text for training language models.

All operators follow the same conventions. The id and text column names are configurable and default to `doc_id` and
`text`. Null text is treated as an empty string, and empty input produces an empty result. Operators prefixed with
`with_` preserve all input rows and columns, except that output columns overwrite existing columns of the same name.
No other columns are read, regardless of their names.
"""
