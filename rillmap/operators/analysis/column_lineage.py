"""Column-level lineage for SQL jobs, traced through subqueries, CTEs, unions and windows.

Each query and table in a statement is modeled as a *relation* with numbered columns. Wildcards are expanded to get each
relation's columns, column references in select lists are resolved to input columns, and the resulting links are traced
to the source tables. Wildcard expansion and link traversal both use pointer doubling, so n levels of nesting take about
log n joins, and each join only includes statements that are still unresolved. Intermediate results identify a statement
by the surrogate key `job`.

Each table also has a `*` column representing any fields missing from its schema. If the schema is known, this column is
*hidden*: it is excluded from the output, but remains a fallback for otherwise unresolved references.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    inline,
    isnotnull,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from rillmap.functions import select_lists, sql_text
from rillmap.functions.identifiers import platform_id
from rillmap.operators.analysis.sql_outline import OUTERMOST_QUERY, Outline
from rillmap.operators.extract import sql_jobs
from rillmap.operators.extract.schemas import get_latest_schemas
from rillmap.operators.relational import get_latest_by_key, union_all
from rillmap.session import run_concurrently
from rillmap.sources.scratch import materialize, materialize_with_metrics

_SELECT_KEY = ["job", "select"]
_CANDIDATE_COLUMNS = ["next", "offered_name", "source_id"]
_IS_FLINK = "kind = 'flink_statement'"
_IS_KSQL = "kind = 'ksql_query'"
_WINDOW_COLUMNS = "array('window_start', 'window_end', 'window_time')"

# Sort keys for ranking the candidate columns of a reference, in priority order. Lower values rank first.
_RESOLUTION_SORT_KEYS = (
    "NOT is_qualified",
    "next.position < 0 AND NOT is_window",
    "distance",
    "NOT is_window",
    "next.position < 0",
    "key = '*'",
    "offered_name != field",
)


def column_lineage(crawl: DataFrame) -> DataFrame:
    """Return one row per SQL job, target topic, output column and source field, using each job's latest listing.

    `derivation` is `copied`, `renamed`, `computed`, or `constant` if the column has no source field. A job whose output
    columns cannot be parsed gets a single `unknown` row. A wildcard expands to the fields of the source's value schema,
    or remains `*` if there is no schema. An ambiguous reference resolves to the inputs known to have the column,
    falling back to those that may have it. `in_schema` indicates whether the schema contains the field. Exact name
    matches take precedence over case-insensitive matches.
    """
    jobs = materialize(_get_sql_statements(crawl))
    outline = Outline.of(jobs)
    items, inputs, targets = run_concurrently(
        crawl.sparkSession,
        lambda: materialize(_with_relation_ids(outline.items())),
        lambda: materialize(_with_source_topics(outline.inputs(), jobs, crawl)),
        lambda: materialize(_get_job_targets(jobs, crawl)),
    )
    columns = materialize(_get_relation_columns(items, inputs))
    column_sources = _trace_column_sources(columns, items, inputs).filter(
        col("relation") == OUTERMOST_QUERY
    )
    outputs = columns.filter(f"relation = {OUTERMOST_QUERY} AND position > 0").select(
        "job", "position", "name"
    )
    has_unexpanded_wildcard = F.expr("bool_or(name <=> '*') OVER (PARTITION BY job)")
    traced_outputs = outputs.join(
        column_sources, ["job", "position"], "left"
    ).withColumn("has_open_star", has_unexpanded_wildcard)
    # An unexpanded wildcard can cover any number of columns, so positions cannot be mapped to the INSERT column list.
    insert_column_name = "IF(has_open_star, NULL, get(insert_columns, position - 1))"
    target_columns = targets.join(traced_outputs, "job", "left").withColumn(
        "column_name",
        F.expr(f"coalesce({insert_column_name}, name, 'EXPR$' || (position - 1))"),
    )
    lineage = target_columns.selectExpr(
        "job",
        "job_id",
        "target_id",
        "column_name",
        "source_id",
        "IF(source_id IS NULL, NULL, coalesce(field, '*')) AS source_field",
        """CASE WHEN position IS NULL THEN 'unknown' WHEN source_id IS NULL THEN 'constant'
                WHEN is_computed THEN 'computed' WHEN lower(column_name) != lower(field) THEN 'renamed'
                ELSE 'copied' END AS derivation""",
        "in_schema IS TRUE AS in_schema",
    )
    return lineage.distinct().drop("job")


def _get_sql_statements(crawl: DataFrame) -> DataFrame:
    listings = union_all(
        [sql_jobs.extract_flink_jobs(crawl), sql_jobs.extract_ksql_jobs(crawl)]
    ).selectExpr(
        "job_id",
        "seq",
        "kind",
        "environment_id",
        "cluster_id",
        "sql_job.sql_text AS sql",
        "sql_job.sink_topics",
    )
    jobs = get_latest_by_key(listings, ["job_id"], "seq")
    return jobs.withColumns(
        {
            "job": monotonically_increasing_id(),
            "sql": select_lists.strip_comments_and_literals("sql"),
        }
    )


def _get_job_targets(jobs: DataFrame, crawl: DataFrame) -> DataFrame:
    flink_sinks = jobs.filter(_IS_FLINK).withColumn(
        "table_name", explode_outer(sql_text.extract_target_tables("sql"))
    )
    ksql_sinks = jobs.filter(_IS_KSQL).withColumn(
        "topic_name", explode_outer(array_compact("sink_topics"))
    )
    return union_all(
        [sql_jobs.with_flink_topic(flink_sinks, crawl), ksql_sinks]
    ).select(
        "job",
        "job_id",
        platform_id("kafka_topic", "topic_name").alias("target_id"),
        select_lists.extract_insert_columns("sql").alias("insert_columns"),
    )


def _with_relation_ids(items: DataFrame) -> DataFrame:
    """Add `relation`: the query ID for a query's first SELECT, which defines its column names, else the SELECT's ID."""
    is_first = col("select") == F.min("select").over(Window.partitionBy("job", "query"))
    return items.withColumn(
        "relation", when(is_first, col("query")).otherwise(col("select"))
    )


def _with_source_topics(
    inputs: DataFrame, jobs: DataFrame, crawl: DataFrame
) -> DataFrame:
    """Add each input's relation ID (`reads`) and, for tables, the topic's `source_id` and `field_names`."""
    inputs = materialize(
        inputs.join(jobs.select("job", "kind", "environment_id", "cluster_id"), "job")
    )
    tables = inputs.filter("subquery IS NULL AND written_name IS NOT NULL")
    flink_tables = tables.filter(_IS_FLINK).withColumn(
        "table_name", sql_text.unqualified("written_name")
    )
    ksql_tables = tables.filter(_IS_KSQL).withColumn(
        "table_name", sql_text.unquoted("written_name")
    )
    topics = union_all(
        [
            sql_jobs.with_flink_topic(flink_tables, crawl),
            sql_jobs.with_ksql_topic(ksql_tables, crawl),
        ]
    )
    schemas = get_latest_schemas(crawl).filter("role = 'value' AND size(fields) > 0")
    schemas = schemas.selectExpr("topic_id AS source_id", "fields.name AS field_names")
    sources = topics.filter("table_name != ''").withColumn(
        "source_id", platform_id("kafka_topic", "topic_name")
    )
    sources_with_fields = sources.join(schemas, "source_id", "left")
    return union_all(
        [sources_with_fields, inputs.filter("subquery IS NOT NULL")]
    ).selectExpr(
        *_SELECT_KEY,
        "input",
        "alias",
        "time_column",
        "coalesce(subquery, input) AS reads",
        "source_id",
        "field_names",
    )


def _get_relation_columns(items: DataFrame, inputs: DataFrame) -> DataFrame:
    """Return `(job, relation, query, position, name, place, source_id, job_has_star)` per SELECT or table column.

    `place` is the sort key within a relation. For a column expanded from a wildcard, it holds the select item, the
    input, 0 (or 1 for a window column), and the column's `place` in that input. Hidden columns have negative positions.
    `source_id` is only set for table columns.
    """
    relation_key = ["job", "relation", "query"]
    fields = inputs.filter("source_id IS NOT NULL").selectExpr(
        "job",
        "reads AS relation",
        "reads AS query",
        "source_id",
        "array_size(field_names) AS listed",
        "posexplode(coalesce(field_names, array()) || array('*')) AS (pos, name)",
    )
    wildcards = (
        items.drop("name")
        .join(inputs, _SELECT_KEY)
        .filter("star_of = '' OR lower(star_of) = alias")
    )
    wildcards = wildcards.withColumn("is_windowed", isnotnull("time_column"))
    window_columns = wildcards.filter("is_windowed").selectExpr(
        "*", f"posexplode({_WINDOW_COLUMNS}) AS (pos, name)"
    )
    column_dfs = [
        fields.selectExpr(
            *relation_key,
            "array(pos) AS place",
            "name",
            "pos = listed AS is_hidden",
            "source_id",
        ),
        items.filter("star_of IS NULL").selectExpr(
            *relation_key, "array(part) AS place", "name"
        ),
        wildcards.selectExpr(
            *relation_key,
            "array(part, input, 0) AS place",
            "reads AS next",
            "is_windowed",
        ),
        window_columns.selectExpr(
            *relation_key, "array(part, input, 1, pos) AS place", "name"
        ),
    ]
    is_window_column = f"array_contains({_WINDOW_COLUMNS}, lower(further.name))"
    expanded = _resolve_transitive_links(
        union_all(column_dfs).selectExpr(
            "*", "relation AS node", "false AS is_replaced"
        ),
        keeps=[*relation_key, "node", "source_id"],
        place="place || further.place",
        is_windowed="is_windowed OR further.is_windowed",
        is_replaced=f"further.is_replaced OR is_windowed AND {is_window_column}",
    ).filter("is_replaced IS NOT TRUE")
    expanded = expanded.withColumn(
        "job_has_star", F.expr("bool_or(size(place) > 1) OVER (PARTITION BY job)")
    )
    sign = F.expr("IF(is_hidden, -1, 1)")
    position = sign * row_number().over(
        Window.partitionBy("job", "relation", sign).orderBy("place")
    )
    return expanded.select(
        *relation_key,
        position.alias("position"),
        "name",
        "place",
        "source_id",
        "job_has_star",
    )


def _trace_column_sources(
    columns: DataFrame, items: DataFrame, inputs: DataFrame
) -> DataFrame:
    """Return `(job, relation, position, source_id, field, in_schema, is_computed)` for each source of a column.

    `field` is null for an unexpanded wildcard. All branches of a union share a `node`: the query's column at that
    position.
    """
    query_columns = columns.filter("source_id IS NULL").selectExpr(
        "* EXCEPT (source_id)", "struct(query AS relation, position) AS node"
    )
    available_columns = columns.filter(col("query") != OUTERMOST_QUERY).selectExpr(
        "job",
        "relation AS reads",
        "name AS offered_name",
        "place AS offered_place",
        "struct(relation, position) AS next",
        "source_id",
        "job_has_star",
    )

    wildcard_columns = query_columns.selectExpr(
        "*", "get(place, 1) AS input", "slice(place, 4, size(place)) AS offered_place"
    )
    wildcard_columns = wildcard_columns.join(inputs.drop("source_id"), ["job", "input"])
    wildcard_links = wildcard_columns.filter("get(place, 2) = 0").join(
        available_columns.filter("job_has_star"), ["job", "reads", "offered_place"]
    )
    window_refs = wildcard_columns.filter("get(place, 2) = 1").selectExpr(
        "*", "array(name) AS path", "0 AS distance"
    )

    expressions = items.filter("star_of IS NULL").drop("query", "name")
    explicit_columns = query_columns.withColumn("part", get("place", 0)).join(
        expressions, ["job", "relation", "part"]
    )
    first_columns = (
        "transform(subqueries, query -> struct(query AS relation, 1 AS position))"
    )
    subquery_links = explicit_columns.selectExpr(
        "job", "node", f"explode({first_columns}) AS next", "true AS is_computed"
    )
    column_refs = explicit_columns.selectExpr(
        *_SELECT_KEY, "node", "is_bare", "explode(paths) AS path"
    )
    reference_links = _resolve_column_references(
        union_all(
            [
                column_refs.join(_get_inputs_in_scope(items, inputs), _SELECT_KEY),
                window_refs,
            ]
        ),
        available_columns,
    )

    links = union_all(
        [
            wildcard_links.select("job", "node", *_CANDIDATE_COLUMNS),
            subquery_links,
            reference_links,
        ]
    )
    return _resolve_transitive_links(
        _resolve_table_links(links),
        keeps=["job", "node"],
        field="coalesce(further.field, field)",
        is_computed="is_computed OR further.is_computed",
    ).select("job", "node.*", "source_id", "field", "in_schema", "is_computed")


def _resolve_table_links(links: DataFrame) -> DataFrame:
    """Resolve links to table columns directly to their fields, so statements without nesting need no traversal."""
    return links.selectExpr(
        "job",
        "node",
        "IF(source_id IS NULL, next, NULL) AS next",
        "source_id",
        "IF(source_id IS NULL OR offered_name = '*', field, coalesce(offered_name, field)) AS field",
        "source_id IS NOT NULL AND offered_name != '*' AS in_schema",
        "is_computed IS TRUE AS is_computed",
    )


def _get_inputs_in_scope(items: DataFrame, inputs: DataFrame) -> DataFrame:
    """Return each SELECT's own inputs and those of enclosing select lists, with their scope `distance`."""
    selects = items.select(*_SELECT_KEY, "query").distinct()
    parent_selects = items.selectExpr(
        "job", "select AS next", "explode(subqueries) AS query"
    )
    local_inputs = inputs.selectExpr(
        *_SELECT_KEY, "alias", "time_column", "reads", "0 AS distance"
    )
    outer_scopes = selects.join(parent_selects, ["job", "query"]).selectExpr(
        *_SELECT_KEY, "next", "1 AS distance"
    )
    scopes = union_all([local_inputs, outer_scopes]).withColumn("node", col("select"))
    return _resolve_transitive_links(
        scopes, keeps=[*_SELECT_KEY, "node"], distance="distance + further.distance"
    ).select(local_inputs.columns)


def _resolve_column_references(
    column_refs: DataFrame, available_columns: DataFrame
) -> DataFrame:
    """Resolve each dotted `path` to its top-ranked candidate columns, given one row per path and input in scope.

    If the first segment is not an input alias, it is treated as a column and the remaining segments as nested fields.
    """
    column_refs = column_refs.selectExpr(
        *_SELECT_KEY,
        *("node", "path", "is_bare", "reads", "distance"),
        "size(path) > 1 AND lower(path[0]) <=> alias AS is_qualified",
        "path[int(is_qualified)] AS written",
        f"time_column IS NOT NULL AND array_contains({_WINDOW_COLUMNS}, lower(written)) AS is_window",
        "IF(is_window, time_column, written) AS field",
    )
    # Match references to columns with a window instead of a join, so matching and ranking share one shuffle by job.
    named_columns = available_columns.filter("offered_name IS NOT NULL").select(
        "job", "reads", struct(*_CANDIDATE_COLUMNS).alias("offer")
    )
    match_keys = F.expr(
        "explode(IF(offer IS NULL, array(lower(field), '*'), array(lower(offer.offered_name))))"
    )
    refs_and_columns = (
        union_all([column_refs, named_columns])
        .repartition("job")
        .withColumn("key", match_keys)
    )
    matches = collect_list("offer").over(Window.partitionBy("job", "reads", "key"))
    refs_with_matches = refs_and_columns.withColumn("matches", matches).filter(
        "offer IS NULL"
    )
    candidates = refs_with_matches.select(
        *column_refs.columns, "key", inline("matches")
    )
    rank = F.rank().over(
        Window.partitionBy(*_SELECT_KEY, "node", "path").orderBy(
            *map(F.expr, _RESOLUTION_SORT_KEYS)
        )
    )
    is_computed = (
        "NOT is_bare OR is_window OR size(path) > 1 + int(is_qualified) AS is_computed"
    )
    best_matches = candidates.withColumn("rank", rank).filter("rank = 1")
    return best_matches.selectExpr(
        "job", "node", *_CANDIDATE_COLUMNS, "field", is_computed
    )


def _resolve_transitive_links(
    links: DataFrame, keeps: Sequence[str], **merge_exprs: str
) -> DataFrame:
    """Iteratively replace each row that has a `next` pointer with that node's rows in the same job, until none remain.

    Columns in `keeps` come from the original row and the rest from the successor row (`further`), unless overridden in
    `merge_exprs`. Fully resolved jobs leave the loop early, so they are not rewritten while deeper jobs are processed.
    """
    column_exprs = {
        name: f"`{name}`" if name in keeps else f"further.{name}"
        for name in links.columns
    } | merge_exprs
    projection = [f"{expr} AS `{name}`" for name, expr in column_exprs.items()]
    is_finished = count("next").over(Window.partitionBy("job")) == 0
    resolved_dfs = []
    while True:
        current_links, metrics = materialize_with_metrics(
            links.withColumn("is_finished", is_finished), open=count("next")
        )
        resolved_dfs.append(current_links.filter("is_finished").drop("is_finished"))
        if not metrics["open"]:
            return union_all(resolved_dfs)
        links = current_links.filter("NOT is_finished").drop("is_finished")
        successors = links.select(
            "job", col("node").alias("next"), struct("*").alias("further")
        )
        links = links.filter("next IS NULL").union(
            links.join(successors, ["job", "next"]).selectExpr(*projection).distinct()
        )
