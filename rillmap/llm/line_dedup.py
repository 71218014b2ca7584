"""Deduplicate repeated runs of lines with a suffix array, using only DataFrame functions.

Each document is encoded as a sequence of line ids. A unique line cannot be part of a repeat, so sequences are split at
unique lines and only the runs of repeated lines are sorted. A suffix array interval with a long enough common prefix
identifies a repeated run: the first occurrence is kept and the others are removed.

Lines end at a line feed and are compared by 128-bit hash, ignoring trailing whitespace. Blank lines are attached to the
preceding line, so they neither break nor form a run. Occurrences are ordered by document id, nulls first, and then by
position in the document. Rows with the same id and text count as one document, not as duplicates of each other; rows
that share only an id are ordered by text hash.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    rtrim,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from rillmap.llm.spans import merge_spans
from rillmap.llm.suffix_array import SuffixArray
from rillmap.operators.relational import aggregate
from rillmap.sources.scratch import materialize

MIN_LINES = 2
LONG_LINE_BYTES = 50

_DOCUMENT_KEY = ["id", "text_hash"]


def find_duplicate_line_spans(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    long_line_bytes: int | None = LONG_LINE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `(id, text_hash, start, end, copies)` for each line span `[start, end)` that duplicates an earlier run.

    A run qualifies if it has at least `min_lines` lines or starts with a line of at least `long_line_bytes` bytes. Each
    span covers the longest common prefix of all its `copies`, so spans may overlap.
    """
    if min_lines < 1:
        raise ValueError("a run needs at least one line")
    repeated_runs = _find_repeated_line_runs(docs, id_column, text_column)
    suffix_array = SuffixArray.build(repeated_runs, through_depth=min_lines)
    is_long = coalesce(col("bytes") >= lit(long_line_bytes), lit(False))
    members = suffix_array.members(1, min_lines).join(
        repeated_runs.drop("length", "symbol"), "position"
    )
    members = materialize(members.filter((col("depth") == min_lines) | is_long))
    duplicates = members.join(
        suffix_array.lcp_intervals(members), ["depth", "interval"]
    ).filter("position > earliest")
    return duplicates.selectExpr(
        *_DOCUMENT_KEY, "line AS start", "line + lcp AS end", "copies"
    )


def with_lines_deduplicated(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    long_line_bytes: int | None = LONG_LINE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate line spans from each text and add `removed_lines`, the number of non-blank lines removed.

    Null texts and texts without duplicates are unchanged. A text becomes empty if all its lines are removed.
    """
    deduplicated = _cut(
        docs.drop("removed_lines"), min_lines, long_line_bytes, id_column, text_column
    )
    return deduplicated.select("row.*", "removed_lines")


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    long_line_bytes: int | None = LONG_LINE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate line spans and drop rows that become blank as a result. All columns are preserved."""
    deduplicated = _cut(docs, min_lines, long_line_bytes, id_column, text_column)
    return deduplicated.filter(
        (col("removed_lines") == 0) | col("row")[text_column].rlike(r"[^ \t\r\n]")
    ).select("row.*")


def _cut(
    docs: DataFrame,
    min_lines: int,
    long_line_bytes: int | None,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Remove duplicate spans and return `(row, removed_lines)`. `row` is a struct to avoid column name collisions."""
    duplicate_spans = merge_spans(
        find_duplicate_line_spans(
            docs, min_lines, long_line_bytes, id_column, text_column
        ),
        _DOCUMENT_KEY,
    )
    rows = docs.select(
        struct("*").alias("row"), _document_key(id_column, text_column).alias("key")
    )
    joined = rows.join(
        duplicate_spans.select(struct(*_DOCUMENT_KEY).alias("key"), "spans"),
        "key",
        "left",
    )
    duplicate_mask = expr("""flatten(transform(spans, (span, i) -> concat(
            array_repeat(false, span.start - coalesce(get(spans, i - 1).end, 0)),
            array_repeat(true, span.end - span.start))))""")
    text = col("row")[text_column]
    remaining = zip_with(
        _split_lines(text),
        duplicate_mask,
        lambda line, is_duplicate: when(is_duplicate, None).otherwise(line),
    )
    new_text = when(isnull("spans"), text).otherwise(array_join(remaining, "\n"))
    removed_count = expr(
        "coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0)"
    )
    return joined.select(
        col("row").withField(text_column, new_text).alias("row"),
        removed_count.alias("removed_lines"),
    )


def _document_key(id_column: str, text_column: str) -> Column:
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def _split_lines(text: Column) -> Column:
    return split(text, r"\n(?=[ \t\r]*+[^\n])")


def _find_repeated_line_runs(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return each repeated line with its `position` in corpus order and the remaining `length` of its run."""
    raw_lines = docs.select(
        inline(array(_document_key(id_column, text_column))),
        col(text_column).alias("text"),
    )
    raw_lines = raw_lines.select(
        *_DOCUMENT_KEY, posexplode(_split_lines(col("text"))).alias("line", "content")
    )
    trimmed = raw_lines.withColumn("content", rtrim("content", lit(" \t\r\n")))
    line_hash = struct(
        xxhash64("content").alias("high"), xxhash64(lit(1), "content").alias("low")
    )
    lines = materialize(
        trimmed.select(
            *_DOCUMENT_KEY,
            "line",
            octet_length("content").alias("bytes"),
            line_hash.alias("symbol")
        )
    )
    lines = lines.filter("bytes > 0").withColumn("prefix", col("symbol.high"))

    # Half of the hash is enough for this prefilter: a false positive will not match anything in the suffix array.
    repeated_hashes = aggregate(lines, ["prefix"], copies=count("*")).filter(
        "copies > 1"
    )
    candidates = (
        materialize(lines.join(repeated_hashes, "prefix", "semi").drop("prefix"))
        .repartitionByRange(*_DOCUMENT_KEY)
        .distinct()
    )
    run_id = col("line") - row_number().over(
        Window.partitionBy(*_DOCUMENT_KEY).orderBy("line")
    )
    remaining_length = (
        F.max("line").over(Window.partitionBy(*_DOCUMENT_KEY, "stretch"))
        - col("line")
        + 1
    )
    with_lengths = (
        candidates.withColumn("stretch", run_id)
        .withColumn("length", remaining_length)
        .drop("stretch")
    )
    sorted_lines = with_lengths.sortWithinPartitions(*_DOCUMENT_KEY, "line")
    return materialize(
        sorted_lines.withColumn("position", monotonically_increasing_id())
    )
