"""Write web pages to `.warc.gz` archives, and read archives of any size in parallel byte-range splits.

Archives are opened with Arrow's file systems: a shared mount, S3, GCS, Azure or HDFS.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    format_string,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rillmap.functions.identifiers import uuid5
from rillmap.functions.times import to_utc
from rillmap.llm.arrays import balanced_slices, byte_lengths
from rillmap.llm.tasks import Batches, map_batches
from rillmap.llm.warc_format import (
    ArchiveReader,
    CorruptArchiveError,
    WarcRecord,
    build_gzip_member,
)
from rillmap.operators.relational import aggregate, union_all
from rillmap.sources.files import path_exists, qualify_path, write_bytes
from rillmap.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 4 * 2**20
PAGE_ID_HEADER = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_ESCAPES = {code: quote(chr(code)) for code in [*range(0x21), 0x7F]}
_BATCH_BYTES = 4 * 2**20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> int:
    """Write one WARC record per row to a new folder and return the record count. `_SUCCESS` marks completion.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest (ID, URL) becomes
    a response record and the others become revisit records that refer to it. Null HTML is written as an empty payload
    and a null URL as `about:blank`; spaces and control characters in URLs are percent-encoded. A row with a null ID is
    always a response. Duplicate rows produce duplicate, identical records.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if path_exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    captures = pages.select(
        col(id_column).alias("id"),
        coalesce(make_valid_utf8(url_column), lit("about:blank")).alias("url"),
        coalesce(col(html_column).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    dedup_candidates = captures.where(
        isnotnull("id") & (length("payload") >= min_revisit_bytes)
    )
    originals = aggregate(
        dedup_candidates,
        ["digest"],
        copies=count("*"),
        original=F.min(struct("id", "url")),
    )
    joined = captures.join(materialize(originals.where("copies > 1")), "digest", "left")

    is_revisit = expr("id IS NOT NULL AND original != struct(id, url)")
    records = joined.select(
        col("id").cast("string"),
        "url",
        "digest",
        _record_id("id", "url").alias("record_id"),
        when(is_revisit, _record_id("original.id", "original.url")).alias("refers_to"),
        col("original.url").alias("refers_to_url"),
        length("payload").alias("payload_bytes"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    date = to_utc(captured_at).strftime("%Y-%m-%dT%H:%M:%SZ")
    record_counts = map_batches(
        records,
        partial(_write_partition, folder, date, compression_level),
        "records BIGINT",
    )
    total = record_counts.agg(F.sum("records")).first()[0] or 0
    write_bytes(spark, f"{folder}/_SUCCESS", b"")
    return total


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    skips_damage: bool = False,
) -> DataFrame:
    """Read the `.warc.gz` files at `path` as one `(file, offset, length, headers, http_header, payload)` row per record.

    Each task scans splits of `split_bytes` and reads the records that start within them, so no index is needed.
    Header names are lowercased. Bytes outside any valid record fail the job unless `skips_damage` is set.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.warc.gz")
        .select("path", "length")
    )
    splits = files.where("length > 0").selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = max(min(num_partitions, splits.count()), 1)
    read_fn = partial(_read_splits, split_bytes, skips_damage)
    return map_batches(
        splits.repartition(num_partitions), read_fn, from_arrow_schema(_RECORD_SCHEMA)
    )


def extract_captured_pages(records: DataFrame) -> DataFrame:
    """Return `(page_id, url, record_type, payload_bytes, payload_digest, refers_to)` for each response and revisit.

    Size and SHA-256 are computed from the payload as read. A revisit takes both from the response it refers to, and
    `refers_to` is that response's page ID. All three are null if the response is missing from `records`.
    """
    get_header = col("headers").getItem
    captures = records.select(
        get_header(PAGE_ID_HEADER.lower()).alias("page_id"),
        get_header("warc-target-uri").alias("url"),
        get_header("warc-type").alias("record_type"),
        coalesce(get_header("warc-refers-to"), get_header("warc-record-id")).alias(
            "response_id"
        ),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    captures = materialize(captures)
    responses = captures.where("record_type = 'response'")
    metadata = struct(
        "payload_bytes", "payload_digest", col("page_id").alias("refers_to")
    )
    response_lookup = aggregate(
        responses, ["response_id"], facts=F.min(metadata)
    ).select("response_id", "facts.*")
    revisits = captures.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    return union_all(
        [responses, revisits.join(response_lookup, "response_id", "left")]
    ).drop("response_id")


def _record_id(id_column: str, url_column: str) -> Column:
    return format_string(
        "<urn:uuid:%s>",
        uuid5(concat_ws(" ", "digest", col(id_column).cast("string"), url_column)),
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _write_partition(folder: str, date: str, level: int, batches: Batches) -> Batches:
    """Write to a hidden temp file and rename it, so retries overwrite their output and no partial file is visible."""
    chunks = (
        batch[span]
        for batch in batches
        for span in balanced_slices(byte_lengths(batch["payload"]), _BATCH_BYTES)
    )
    members = (
        _serialize_page_record(row, date, level)
        for chunk in chunks
        for row in chunk.to_pylist()
    )
    if not (first_member := next(members, None)):
        return
    (file_system, path), task_context = _resolve_filesystem(folder), TaskContext.get()
    file_name = f"part-{task_context.partitionId():05}.warc.gz"
    temp_path = f"{path}/_{file_name}.{task_context.taskAttemptId()}"
    record_count = 1
    file_system.create_dir(path)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        file.write(first_member)
        for record_count, member in enumerate(members, 2):
            file.write(member)
    file_system.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch({"records": [record_count]})


def _serialize_page_record(page: dict, date: str, level: int) -> bytes:
    headers = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"].translate(_URL_ESCAPES),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_HEADER: page["id"] and page["id"].translate(_URL_ESCAPES),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"]:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = page["refers_to"]
        headers["WARC-Refers-To-Target-URI"] = page["refers_to_url"].translate(
            _URL_ESCAPES
        )
        headers["WARC-Refers-To-Date"] = date
    return build_gzip_member(
        headers, _HTTP_HEADER % page["payload_bytes"] + page["payload"], level
    )


def _read_splits(split_bytes: int, skips_damage: bool, batches: Batches) -> Batches:
    for uri, start in (
        split.values() for batch in batches for split in batch.to_pylist()
    ):
        file_system, path = _resolve_filesystem(uri)
        try:
            with file_system.open_input_file(path) as file:
                yield from _batch_records(
                    uri,
                    ArchiveReader(file).records_starting_in(
                        start, start + split_bytes, skips_damage
                    ),
                )
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{uri}: {error}") from None


def _batch_records(uri: str, records: Iterable[WarcRecord]) -> Batches:
    rows, buffered_bytes = [], 0
    for record in records:
        rows.append(
            (
                uri,
                record.start,
                record.end - record.start,
                record.headers,
                *record.http_parts(),
            )
        )
        buffered_bytes += len(record.block) + record.end - record.start
        if buffered_bytes >= _BATCH_BYTES:
            yield _to_record_batch(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield _to_record_batch(rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [
            pa.array(column, dtype)
            for column, dtype in zip(zip(*rows), _RECORD_SCHEMA.types)
        ],
        _RECORD_SCHEMA,
    )
