"""Extract topics, their consumer groups, and their governance catalog metadata."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    explode_outer,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from rillmap.functions.identifiers import platform_id
from rillmap.functions.json_text import (
    json_object,
    json_object_with_nulls,
    patch_json_object,
)
from rillmap.functions.text import (
    filled,
    compact_array,
    sorted_distinct,
    format_template,
)
from rillmap.model import Graph
from rillmap.operators.extract.crawl import filter_named_items, build_platform_nodes
from rillmap.operators.relational import (
    aggregate,
    distinct_keys,
    last_non_null,
    get_latest_by_key,
    union_all,
)

CONSOLE_URL = "https://console.example"

# Identify internal topics by name prefix because the `is_internal` flag is unreliable.
_INTERNAL_PREFIXES = ("_", "confluent")
_SETTINGS = ("partitions_count", "replication_factor", "is_internal")


def _get_user_topics(crawl: DataFrame, console_url: str = CONSOLE_URL) -> DataFrame:
    topics = filter_named_items(crawl, "topic")
    for prefix in _INTERNAL_PREFIXES:
        topics = topics.filter(~col("item_name").startswith(prefix))
    url_template = "{console}/environments/{environment_id}/clusters/{cluster_id}/topics/{item_name}"
    return topics.select(
        platform_id("kafka_topic", "item_name").alias("node_id"),
        "environment_id",
        expr("item_name AS topic_name"),
        "cluster_id",
        "topic.partitions_count",
        "topic.replication_factor",
        expr("coalesce(topic.is_internal, false) AS is_internal"),
        format_template(url_template, console=lit(console_url)).alias("url"),
        "seq",
    )


def build_topic_inventory(
    crawl: DataFrame, console_url: str = CONSOLE_URL
) -> DataFrame:
    """Return the latest metadata for each user topic, deduplicated by environment and topic name."""
    topics = aggregate(
        _get_user_topics(crawl, console_url),
        ["node_id", "environment_id", "topic_name"],
        cluster_id=last_non_null("cluster_id", "seq"),
        settings=max_by(struct(*_SETTINGS), "seq"),
        url=last_non_null("url", "seq"),
    )
    return topics.select(
        "node_id", "environment_id", "topic_name", "cluster_id", "settings.*", "url"
    )


def _parse_membership_listings(crawl: DataFrame) -> DataFrame:
    topic_refs = filter_named_items(crawl, "consumer_group").selectExpr(
        "seq",
        "environment_id",
        "cluster_id",
        "item_name",
        """inline(
            transform(coalesce(consumer.lags, array()), l -> struct(l.topic_name, coalesce(l.lag, 0) AS lag))
            || transform(coalesce(consumer.offset_topics, array()), t -> struct(t AS topic_name, bigint(NULL) AS lag))
        )""",
    )
    topic_keys = ["environment_id", "cluster_id", "topic_name"]
    topic_lags = topic_refs.groupBy("seq", "item_name", *topic_keys).agg(
        F.max("lag").alias("max_lag")
    )
    matched_lags = topic_lags.join(
        distinct_keys(_get_user_topics(crawl), topic_keys), topic_keys, "semi"
    )
    has_lags = count("max_lag").over(Window.partitionBy("seq")) > 0
    return (
        matched_lags.withColumn("has_lags", has_lags)
        .filter("max_lag IS NOT NULL OR NOT has_lags")
        .select(
            platform_id("consumer_group", "item_name").alias("group_id"),
            platform_id("kafka_topic", "topic_name").alias("topic_id"),
            "max_lag",
            "seq",
        )
    )


def extract_consumer_memberships(crawl: DataFrame) -> DataFrame:
    """Return `(group_id, topic_id, max_lag)` for the crawled topics that each group consumes in its own cluster.

    Lag reports take precedence. A group listing with no lag report for any known topic falls back to the
    topics with committed offsets, with a null `max_lag`.
    """
    return get_latest_by_key(
        _parse_membership_listings(crawl), ["group_id", "topic_id"], "seq"
    ).drop("seq")


def observe_topics(crawl: DataFrame, console_url: str = CONSOLE_URL) -> Graph:
    """Build topic and consumer group nodes and the `member_of` edges between them."""
    topics = build_platform_nodes(
        _get_user_topics(crawl, console_url),
        "kafka_topic",
        "topic_name",
        attributes=json_object_with_nulls(**{name: name for name in _SETTINGS}),
        url=col("url"),
    )
    groups = build_platform_nodes(
        filter_named_items(crawl, "consumer_group"),
        "consumer_group",
        attributes=json_object_with_nulls(
            state="item_state", is_simple="consumer.is_simple"
        ),
    )
    memberships = _parse_membership_listings(crawl).withColumn(
        "attributes", json_object(max_lag="max_lag")
    )
    edges = memberships.selectExpr(
        "seq",
        "group_id AS src_id",
        "topic_id AS dst_id",
        "'member_of' AS edge_type",
        "attributes",
    )
    return Graph(union_all([topics, groups]), edges)


def _aggregate_governance_metadata(crawl: DataFrame) -> DataFrame:
    records = filter_named_items(crawl, "governance").select(
        platform_id("kafka_topic", "item_name").alias("node_id"),
        "seq",
        "governance.owner",
        "governance.description",
        explode_outer("governance.classifications").alias("classification"),
    )
    return aggregate(
        records,
        ["node_id"],
        owner=last_non_null(filled("owner"), "seq"),
        description=last_non_null(filled("description"), "seq"),
        classifications=collect_set("classification"),
    )


def get_topic_governance(crawl: DataFrame) -> DataFrame:
    """Return `(node_id, owner, description, tags)` per user topic. Empty values do not overwrite earlier ones."""
    topics = (
        _get_user_topics(crawl)
        .select("node_id")
        .distinct()
        .join(_aggregate_governance_metadata(crawl), "node_id", "left")
    )
    return topics.select(
        "node_id",
        "owner",
        "description",
        sorted_distinct("classifications").alias("tags"),
    )


def apply_governance(nodes: DataFrame, crawl: DataFrame) -> DataFrame:
    """Enrich topic nodes with their owner and description, and add their classifications to the tags."""
    patch = when(
        isnotnull("classifications"),
        json_object(owner="owner", description="description"),
    )
    enriched_nodes = nodes.join(
        _aggregate_governance_metadata(crawl), "node_id", "left"
    ).withColumns(
        {
            "attributes": patch_json_object("attributes", patch),
            "tags": sorted_distinct(concat("tags", compact_array("classifications"))),
        }
    )
    return enriched_nodes.select(nodes.columns)
