"""Parse SQL statements into DataFrames of select items and inputs, at any nesting depth.

Each statement is exploded into one row per token. Cumulative window aggregates then determine each token's nesting
depth and its query, SELECT and clause. All windows are partitioned by statement, so the tokens are shuffled only once.
A query's ID is the position of its opening parenthesis, and a SELECT's ID is the position of its keyword.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    last,
    lead,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract,
    struct,
    upper,
    when,
)

from rillmap.functions import select_lists, sql_text
from rillmap.functions.json_text import named_struct
from rillmap.sources.documents import with_parsed_column
from rillmap.sources.scratch import materialize

OUTERMOST_QUERY = -1

# Tokens that delimit clauses. Conditions need no delimiter because only the start of each input is parsed.
_CLAUSES = ("WITH", "SELECT", "FROM", "BY", "UNION", "EXCEPT", "INTERSECT", ";")

# Token rows are many times larger than the SQL text, and each task has to sort all of its rows.
SQL_BYTES_PER_TASK = 2**21


@dataclass(frozen=True)
class Outline:
    """SQL clauses split on commas, stored as `parts(job, query, select, clause, part, text, ends_at, query_ends_at)`."""

    parts: DataFrame

    @classmethod
    def of(cls, statements: DataFrame) -> "Outline":
        """Parse `statements(job, sql)`. The SQL must be preprocessed with `strip_comments_and_literals`."""
        query_window = _cumulative_window("query")
        is_keyword = col("is_outside") & col("word").isin(*_CLAUSES)
        is_separator = is_keyword | (col("is_outside") & col("word").isin(",", "JOIN"))
        tokens = _tokenize_by_query(statements).select(
            "job",
            "query",
            "pos",
            when(~is_separator, col("token")).alias("token"),
            _last_value_when(
                is_keyword & (col("word") == "SELECT"), col("pos"), query_window
            ).alias("select"),
            _last_value_when(is_keyword, col("word"), query_window).alias("clause"),
            _last_value_when(is_separator, col("pos"), query_window).alias("part"),
            F.max("pos")
            .over(Window.partitionBy("job", "query"))
            .alias("query_ends_at"),
        )
        parts = tokens.groupBy(
            "job", "query", "select", "clause", "part", "query_ends_at"
        ).agg(
            expr(
                "array_join(sort_array(collect_list(struct(pos, token))).token, '') AS text"
            ),
            F.max("pos").alias("ends_at"),
        )
        return cls(materialize(_wrap_parenthesized_queries(parts)))

    def items(self) -> DataFrame:
        """Return `(job, query, select, part, star_of, name, is_bare, paths, subqueries)` for each select item.

        `name` is the alias, or the column name for a bare reference. `paths` lists the item's dotted identifiers.
        """
        select_parts = self.parts.filter("clause = 'SELECT' AND text != ''")
        item = struct(
            *(
                value.alias(name)
                for name, value in select_lists.parse_select_item("text").items()
            )
        )
        items = with_parsed_column(select_parts, "item", item).select(
            "job", "query", "select", "part", "item.*"
        )
        last_term = "try_element_at(terms, -1)"
        previous_term = "try_element_at(terms, -2)"
        has_implicit_alias = f"alias IS NULL AND size({last_term}.path) = 1 AND {previous_term}.ends_operand"
        items = items.withColumns(
            {
                "alias": expr(f"IF({has_implicit_alias}, {last_term}.path[0], alias)"),
                "terms": expr(
                    f"IF({has_implicit_alias}, slice(terms, 1, size(terms) - 1), terms)"
                ),
            }
        )
        return items.selectExpr(
            "* EXCEPT (alias, terms)",
            f"coalesce(alias, IF(size(terms) = 1, try_element_at({last_term}.path, -1), NULL)) AS name",
            f"size(terms) = 1 AND size({last_term}.path) > 0 AS is_bare",
            "array_distinct(filter(terms.path, path -> size(path) > 0)) AS paths",
            "array_compact(terms.subquery) AS subqueries",
        )

    def inputs(self) -> DataFrame:
        """Return `(job, select, input, alias, subquery, written_name, time_column)`, resolving CTEs to subqueries.

        A CTE is in scope from the end of its definition to the end of the enclosing query. The nearest definition
        shadows any others with the same name.
        """
        inputs = self.parts.filter("clause = 'FROM'").withColumns(
            select_lists.parse_from_item("text")
        )
        ctes = self.parts.filter("clause = 'WITH'").select(
            "job",
            lower(select_lists.extract_cte_name("text")).alias("known_as"),
            struct(
                "ends_at",
                "query_ends_at",
                select_lists.extract_subquery_id("text").alias("query"),
            ).alias("definition"),
        )
        ctes = ctes.groupBy("job", "known_as").agg(
            collect_list("definition").alias("definitions")
        )
        named_inputs = inputs.withColumn(
            "known_as", lower(sql_text.unquoted("written_name"))
        )
        nearest_cte = "array_max(filter(definitions, cte -> part BETWEEN cte.ends_at AND cte.query_ends_at)).query"
        return named_inputs.join(ctes, ["job", "known_as"], "left").select(
            "job",
            "select",
            col("part").alias("input"),
            lower(coalesce("alias", sql_text.unqualified("written_name"))).alias(
                "alias"
            ),
            expr(f"coalesce(subquery, {nearest_cte}) AS subquery"),
            "written_name",
            "time_column",
        )


def _repartition_by_sql_length(statements: DataFrame) -> DataFrame:
    """Repartition based on total SQL length. AQE would use the compressed size and create oversized partitions."""
    total_bytes = statements.agg(F.sum(octet_length("sql"))).first()[0] or 0
    parallelism = statements.sparkSession.sparkContext.defaultParallelism
    return statements.repartition(
        max(parallelism, total_bytes // SQL_BYTES_PER_TASK + 1), "job"
    )


def _tokenize_by_query(statements: DataFrame) -> DataFrame:
    """Return each token with its innermost `query` and whether it is outside all nested brackets (`is_outside`).

    A subquery appears in its parent query as a single placeholder token.
    """
    tokens = _repartition_by_sql_length(statements).select(
        "job", posexplode(select_lists.tokens("sql")).alias("pos", "token")
    )
    tokens = tokens.withColumn("word", upper(regexp_extract("token", r"(?U)\S+", 0)))
    tokens = tokens.selectExpr(
        "*", "word IN ('(', '[') AS opens", "word IN (')', ']') AS closes"
    )
    next_word = lead("word", default="").over(Window.partitionBy("job").orderBy("pos"))
    # Opening and closing brackets have the same depth as the tokens they enclose.
    depth = F.sum(expr("int(opens) - int(closes)")).over(_cumulative_window()) + expr(
        "int(closes)"
    )
    tokens = tokens.withColumns(
        {"level": depth, "opens_query": col("opens") & next_word.isin("SELECT", "WITH")}
    )
    enclosing_bracket = _last_value_when(
        col("opens"), struct("pos", "opens_query"), _cumulative_window("level")
    )
    tokens = tokens.withColumn("bracket", enclosing_bracket).selectExpr(
        "*", "closes AND bracket.opens_query IS TRUE AS closes_query"
    )
    tokens = tokens.withColumn(
        "nesting",
        F.sum(expr("int(opens_query) - int(closes_query)")).over(_cumulative_window()),
    )
    query_start = _last_value_when(
        col("opens_query"), col("pos"), _cumulative_window("nesting")
    )
    placeholder = select_lists.subquery_placeholder(col("bracket.pos"))
    return tokens.select(
        "job",
        "pos",
        "word",
        "opens_query",
        coalesce(query_start, lit(OUTERMOST_QUERY)).alias("query"),
        expr("bracket.opens_query IS NOT FALSE AS is_outside"),
        when(col("closes_query"), placeholder).otherwise(col("token")).alias("token"),
    ).filter("NOT opens_query")


def _wrap_parenthesized_queries(parts: DataFrame) -> DataFrame:
    """Rewrite a parenthesized query used in place of a SELECT as `SELECT * FROM (query)`."""
    subquery = select_lists.extract_subquery_id("text")
    is_bare_subquery = coalesce("clause", lit(";")).isin(";", "UNION") & isnotnull(
        subquery
    )
    clauses = {"SELECT": lit("*"), "FROM": select_lists.subquery_placeholder(subquery)}
    wrapper_parts = (
        named_struct(select="ends_at", clause=lit(keyword), part="ends_at", text=text)
        for keyword, text in clauses.items()
    )
    rows = when(is_bare_subquery, array(*wrapper_parts)).otherwise(
        array(struct("select", "clause", "part", "text"))
    )
    return parts.select("job", "query", "ends_at", "query_ends_at", inline(rows))


def _cumulative_window(*partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy("job", *partition_cols)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _last_value_when(condition: Column, value: Column, window: WindowSpec) -> Column:
    return last(when(condition, value), ignorenulls=True).over(window)
