"""Link prediction: suggest topics that a consumer group likely reads when its lag reports are incomplete.

A *family* is the set of topics in one environment that share a token, either in their own names or in the names
of adjacent jobs. A *signal* connects a group to a family, either through the group's name or through a topic it is
known to consume. From the known links, the model estimates the precision of each signal type by family size, and
the prior probability that a topic is consumed given the last token of its name.

A topic's score is based on the strongest signal to any of its families. The ranking within a family is the same for
every group, so the top few topics per family are enough to compute a group's exact top-k suggestions. This avoids
joining each group to every topic in a family.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    row_number,
)

from rillmap.model import DATA_EDGE_TYPES, Graph
from rillmap.operators.graph.selection import filter_nodes_by_type
from rillmap.operators.relational import aggregate, union_all, with_position
from rillmap.sources.scratch import checkpointed

LINK_KEY = ["group_id", "topic_id"]

_WORD_ORIGINS = ["topic", "job"]


def get_membership_links(graph: Graph) -> DataFrame:
    """Return `(group_id, topic_id, seq)` for each `member_of` edge from a consumer group to a topic."""
    links = graph.edges.filter("edge_type = 'member_of'").selectExpr(
        "src_id AS group_id", "dst_id AS topic_id", "seq"
    )
    groups = _get_tokenized_nodes(graph, "consumer_group", "group_id")
    topics = _get_tokenized_nodes(graph, "kafka_topic", "topic_id")
    return links.join(groups, "group_id", "semi").join(topics, "topic_id", "semi")


def suggest_memberships(
    graph: Graph, known_links: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return `(group_id, topic_id, rank_no, score)` for each group's `top_k` topics, excluding `known_links`.

    The graph's `member_of` edges are ignored, so links can be held out to evaluate the model.
    """
    distinct_links = checkpointed(known_links.select(LINK_KEY).distinct())
    topics = _with_consumption_prior(
        _get_tokenized_nodes(graph, "kafka_topic", "topic_id").filter(
            "environment_id IS NOT NULL"
        ),
        distinct_links,
    )
    families = _get_family_members(graph, checkpointed(topics))
    members = checkpointed(
        with_position(families, ["family"], desc("appeal"), "topic_id")
    )
    signals = checkpointed(_get_group_family_signals(graph, members, distinct_links))

    signal_type_key = ["by_name", "origin", "size_class"]
    signal_precision = signals.groupBy(signal_type_key).agg(
        expr("(sum(hits) + 1) / (sum(tries) + 2) AS trust")
    )
    candidate_positions = signals.join(signal_precision, signal_type_key).selectExpr(
        "group_id",
        "family",
        "trust",
        f"explode(sequence(1, least(size, linked + {top_k}))) AS position",
    )
    scores = (
        candidate_positions.join(members, ["family", "position"])
        .groupBy(LINK_KEY)
        .agg(expr("max(trust * (1 + appeal) / 2) AS score"))
    )
    rank_window = Window.partitionBy("group_id").orderBy(desc("score"), "topic_id")
    ranked = scores.join(distinct_links, LINK_KEY, "anti").withColumn(
        "rank_no", row_number().over(rank_window)
    )
    return ranked.filter(col("rank_no") <= top_k).select(*LINK_KEY, "rank_no", "score")


def compute_recall(suggestions: DataFrame, held_out: DataFrame) -> float | None:
    """Return the fraction of held-out links found in the suggestions, or None if `held_out` is empty."""
    joined = held_out.join(suggestions, LINK_KEY, "left")
    return joined.agg(expr("avg(int(rank_no IS NOT NULL))")).first()[0]


def _tokenize_name(name_col: str) -> Column:
    return regexp_extract_all(lower(name_col), lit(r"[\p{L}\p{N}]+"), 0)


def _family_key() -> Column:
    return concat_ws(" ", "word", "origin", "environment_id").alias("family")


def _get_tokenized_nodes(graph: Graph, node_type: str, id_col: str) -> DataFrame:
    return filter_nodes_by_type(graph.nodes, node_type).select(
        col("node_id").alias(id_col),
        "environment_id",
        _tokenize_name("qualified_name").alias("words"),
    )


def _with_consumption_prior(topics: DataFrame, known_links: DataFrame) -> DataFrame:
    """Add the prior `appeal`: the Laplace-smoothed fraction of consumed topics among those with the same last token."""
    topics = topics.withColumn(
        "last_word", expr("coalesce(try_element_at(words, -1), '')")
    )
    consumed_topics = known_links.selectExpr("topic_id", "true AS is_read").distinct()
    prior = expr("(count(is_read) + 1) / (count(*) + 2)")
    priors = aggregate(
        topics.join(consumed_topics, "topic_id", "left"), ["last_word"], appeal=prior
    )
    return topics.join(priors, "last_word")


def _get_family_members(graph: Graph, topics: DataFrame) -> DataFrame:
    neighbors = graph.edges.filter(col("edge_type").isin(*DATA_EDGE_TYPES)).selectExpr(
        "stack(2, src_id, dst_id, dst_id, src_id) AS (topic_id, node_id)"
    )
    job_tokens = neighbors.join(
        graph.nodes.select("node_id", _tokenize_name("qualified_name").alias("words")),
        "node_id",
    )
    topic_tokens = union_all(
        [
            topics.withColumn("origin", lit("topic")),
            topics.drop("words")
            .join(job_tokens, "topic_id")
            .withColumn("origin", lit("job")),
        ]
    )
    return (
        topic_tokens.withColumn("word", explode("words"))
        .select(_family_key(), "origin", "environment_id", "topic_id", "appeal")
        .distinct()
    )


def _get_group_family_signals(
    graph: Graph, members: DataFrame, known_links: DataFrame
) -> DataFrame:
    """Return one row per group, family and signal type, with the `hits` and `tries` used to estimate precision."""
    groups = _get_tokenized_nodes(graph, "consumer_group", "group_id").filter(
        "environment_id IS NOT NULL"
    )
    group_tokens = groups.withColumn("word", explode("words"))
    name_signals = group_tokens.withColumn(
        "origin", explode(lit(_WORD_ORIGINS))
    ).select("group_id", _family_key(), "word")
    same_environment_links = known_links.join(members, "topic_id").join(
        groups, ["group_id", "environment_id"], "semi"
    )
    group_family_stats = (
        union_all([name_signals, same_environment_links])
        .groupBy("group_id", "family")
        .agg(expr("count(word) > 0 AS named"), expr("count(topic_id) AS linked"))
    )
    family_sizes = members.groupBy("family", "origin").agg(count("*").alias("size"))
    # Leave-one-out: exclude the link that produced a signal from that signal's hits and tries.
    signals = group_family_stats.join(family_sizes, "family").selectExpr(
        "*",
        "int(log2(size)) AS size_class",
        """stack(2, true, named, linked, size,
                    false, linked > 0, linked - 1, size - 1) AS (by_name, points, hits, tries)""",
    )
    return signals.filter("points")
