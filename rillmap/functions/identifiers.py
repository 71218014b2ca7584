"""Deterministic node and run ids. They are derived only from names, so they are stable across runs and jobs."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    overlay,
    regexp_replace,
    sha1,
    substring,
    to_binary,
    translate,
)

from rillmap.functions.text import ColumnOrName, null_to_empty, format_template
from rillmap.model import GLUE, GOOGLE, PLATFORM, UNITY

# The first two segments of a catalog table's id, by catalog type.
_TABLE_PREFIXES = {
    UNITY: "databricks:uc_table",
    GLUE: "aws:glue_table",
    GOOGLE: "google:google_table",
}


def node_id(
    prefix: str, name: ColumnOrName, environment: ColumnOrName = "environment_id"
) -> Column:
    """Build the id `<prefix>:<environment>:<name>`, where the prefix is `<system>:<kind>`."""
    return format_template(
        prefix + ":{environment}:{name}",
        environment=null_to_empty(environment),
        name=name,
    )


def platform_id(node_type: str, name: ColumnOrName) -> Column:
    """Build the id of a streaming-platform node in the row's environment."""
    return node_id(f"{PLATFORM}:{node_type}", name)


def catalog_table_id(
    catalog_type: str, name: ColumnOrName, environment: ColumnOrName = "environment_id"
) -> Column:
    """Build the id of a Unity, Glue or Google catalog table."""
    return node_id(_TABLE_PREFIXES[catalog_type], name, environment)


def bigquery_table_name(topic: ColumnOrName) -> Column:
    """Convert a topic name to its BigQuery table name."""
    return translate(topic, ".-", "__")


def uuid5(name: ColumnOrName) -> Column:
    """Compute the version 5 UUID (RFC 9562) of a UTF-8 string in the DNS namespace."""
    digest = sha1(concat(lit(uuid.NAMESPACE_DNS.bytes), to_binary(name, lit("utf-8"))))
    variant_digit = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return regexp_replace(
        overlay(digest, variant_digit, 17),
        r"(.{8})(.{4}).(.{3})(.{4})(.{12}).*",
        "$1-$2-5$3-$4-$5",
    )
