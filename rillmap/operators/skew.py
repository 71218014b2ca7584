"""Joins that preserve parallelism under key skew.

Adaptive query execution (AQE) splits skewed join partitions based on input size. It cannot detect a partition with
small input and large output, such as a many-to-many join with high fan-out. Salting handles that case.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

HOT_KEY_ROWS = 20_000

# Any key outside the top 1,000 holds less than 0.1% of the rows and is not treated as hot.
MAX_HOT_KEYS = 1_000


def find_hot_keys(df: DataFrame, key: str, threshold: int) -> dict:
    """Return row counts for keys with more than `threshold` rows, limited to the top `MAX_HOT_KEYS`."""
    counts = (
        df.groupBy(key).count().filter(f"{key} IS NOT NULL AND count > {threshold}")
    )
    return dict(counts.orderBy(desc("count"), key).limit(MAX_HOT_KEYS).collect())


@dataclass(frozen=True)
class Salting:
    """The number of salt buckets for each hot key of a table."""

    ways: dict

    @classmethod
    def measure(
        cls, df: DataFrame, key: str, rows_per_salt: int = HOT_KEY_ROWS
    ) -> "Salting":
        """Compute salt bucket counts for keys with more than `rows_per_salt` rows."""
        max_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        row_counts = find_hot_keys(df, key, rows_per_salt)
        return cls(
            {
                value: min(count // rows_per_salt + 1, max_salts)
                for value, count in row_counts.items()
            }
        )

    def one_salt(self, key: Column) -> Column:
        """Return the salt for a row of the skewed table. Hashing the row keeps it deterministic across task retries."""
        return pmod(F.hash("*"), self._ways_of(key)) if self.ways else lit(0)

    def every_salt(self, key: Column) -> Column:
        """Return a salt column that replicates each lookup row once per salt bucket of its key."""
        return (
            explode(sequence(lit(0), self._ways_of(key) - 1)) if self.ways else lit(0)
        )

    def _ways_of(self, key: Column) -> Column:
        hot_keys = list(self.ways)
        salt_counts = list(self.ways.values())
        index = array_position(lit(hot_keys), key).cast("int")
        return when(key.isin(hot_keys), element_at(lit(salt_counts), index)).otherwise(
            1
        )


def salted_left_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    rows_per_salt: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left join `facts` to `lookup`, salting the hot keys of `facts` to spread them across tasks."""
    salting = Salting.measure(facts, join_key, rows_per_salt)
    salted_facts = facts.withColumn("salt", salting.one_salt(col(join_key)))
    salted_lookup = lookup.withColumn("salt", salting.every_salt(col(join_key)))
    return salted_facts.join(salted_lookup, [join_key, "salt"], "left").drop("salt")


def one_to_many_left_join(
    parents: DataFrame, children: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join `parents` to `children`, where `children` may be heavily skewed toward one parent.

    Uses an inner join plus an anti join: AQE can split either side of an inner join, but not a left join's right side.
    """
    unmatched_parents = parents.join(
        children.select(*join_keys).distinct(), list(join_keys), "anti"
    )
    return parents.join(children, list(join_keys)).unionByName(
        unmatched_parents, allowMissingColumns=True
    )
