"""Builders for small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    " leading and trailing  ",
    "MiXed CASE, ÉCOLE école ΟΔΥΣΣΕΥΣ İstanbul ß",
    "no  break   wide　 spaces\u0085 here   now",
    "combining é ́ marks and 漢字かな and \U0001f600‍\U0001f525",
    "nul \x00 and \x1f controls \x7f",
    "<|endoftext|> a <|startoftext|>b <s></s> <unk> <0x41>",
    "it's  they're\n\n  indented   code(); 1234567890",
    "one" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id doc row key size bucket block root tile score label draw turn part count spans start end line position
    length rank symbol text_hash identity encoded digest payload vector leaf token""".split()


def generate_text(rng, num_words, vocabulary=5000):
    """Generate random text with a long-tailed word frequency distribution."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def generate_long_text(num_words=300_000):
    return generate_text(random.Random(1), num_words)


def make_documents(spark, texts, ids=None, clashing=False):
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    if clashing:
        columns |= {
            name: pa.array([name] * len(texts), pa.string())
            for name in [*CONFLICTING_COLUMNS, "dotted.name"]
        }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def to_binary_array(texts):
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def read_sample_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_tables(data_dir, **tables):
    for name, table in tables.items():
        pq.write_table(table, Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def run_duckdb_query(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()
