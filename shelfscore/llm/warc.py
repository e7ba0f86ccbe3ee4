"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory with ``bundles/*.warc.zst`` and a Parquet table ``index`` that maps every
record id to a bundle, a frame and an offset in that frame. Records are formatted and parsed by
Spark expressions; tasks only compress and fetch frames.

A completed bundle is renamed to its content hash and becomes visible to readers only once Spark
commits the index rows that reference it. Failed or retried tasks are therefore safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    length,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    struct,
    to_json,
    when,
)

from shelfscore.llm.arrays import iter_row_slices
from shelfscore.llm.lookups import content_hash, skew_aware_join
from shelfscore.llm.seekable import SeekableReader, SeekableWriter
from shelfscore.session import checkpointed
from shelfscore.sources import files

MIN_REVISIT_BYTES = 1000
FRAME_BYTES = 2**18
BUNDLE_BYTES = 2**28
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"
_BLANK_LINE = b"\r\n\r\n"
_RECORDS_PER_BUNDLE = 200_000
_FRAMES_PER_READ = 32
_FETCH_BATCH_BYTES = 2**22


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    *,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``); return the index.

    ``archive_dir`` must be accessible to Spark and ``pyarrow.fs`` on every executor and must not
    already contain an archive. Payloads of at least ``min_revisit_bytes`` are deduplicated: the
    page with the largest id becomes a ``response`` and the rest are ``revisit`` records that
    refer to it.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and line breaks
    and spaces in URLs are percent-encoded. Null ids sort lowest. Duplicate rows are all written
    with the same record id. Other columns are ignored, and empty input produces no bundles.
    """
    spark = pages.sparkSession
    bundles_uri = files.qualify_path(spark, files.child_path(archive_dir, "bundles"))

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_row_slices(batch["record"])
        )
        records = (row for chunk in chunks for row in chunk.to_pylist())
        for first in records:
            yield _write_bundle(
                chain([first], records), bundles_uri, frame_bytes, bundle_bytes, level
            )

    records = _format_records(
        _mark_duplicate_payloads(pages, min_revisit_bytes), captured_at
    )
    records.mapInArrow(write_bundles, _INDEX_SCHEMA).write.parquet(
        files.child_path(archive_dir, "index")
    )
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        files.child_path(archive_dir, "index")
    )


def read_records(index_df: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records referenced by ``index_df``, decompressing only their frames.

    Returns ``record_id``, ``page_id``, ``url``, ``record_type``, ``refers_to_record`` and
    ``payload``, which is empty for a revisit.
    """
    bundles_uri = files.qualify_path(
        index_df.sparkSession, files.child_path(archive_dir, "bundles")
    )

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in _fetch_records(
            (row for batch in batches for row in batch.to_pylist()), bundles_uri
        ):
            header, _, block = record.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)
            buffer.append({"head": header, "payload": block.partition(_BLANK_LINE)[2]})
            buffered_bytes += len(record)
            if buffered_bytes >= _FETCH_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    def extract_header(name: str) -> Column:
        value = regexp_extract(col("head").cast("string"), f"\r\n{name}: ([^\r]*)", 1)
        return nullif(value, lit(""))

    # Index rows are far smaller than their records, so Spark must not coalesce these partitions.
    n_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index_df.select("bundle", "frame", "offset", "length")
        .repartition(n_partitions, "bundle", floor(col("frame") / _FRAMES_PER_READ))
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(fetch_records, "head binary, payload binary")
        .select(
            extract_header("WARC-Record-ID").alias("record_id"),
            extract_header("Page-ID").cast("long").alias("page_id"),
            extract_header("WARC-Target-URI").alias("url"),
            extract_header("WARC-Type").alias("record_type"),
            extract_header("WARC-Refers-To").alias("refers_to_record"),
            "payload",
        )
    )


def resolve_revisits(records: DataFrame, *inherited_cols: str) -> DataFrame:
    """Fill each revisit's ``inherited_cols``, such as ``payload``, from the response it refers to.

    Also adds ``refers_to``, the page id of that response. These columns are null for a revisit
    whose response is not in ``records``.
    """
    records = checkpointed(records)
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    revisits = records.filter(is_revisit).drop(*inherited_cols)
    revisit_counts = revisits.groupBy("refers_to_record").agg(count("*").alias("n"))
    response_lookup = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *inherited_cols,
    )
    originals = checkpointed(
        response_lookup.dropDuplicates(["refers_to_record"]).join(
            revisit_counts, "refers_to_record"
        )
    )
    resolved = skew_aware_join(
        revisits, originals, "refers_to_record", "left", spread_by="record_id"
    )
    return responses.unionByName(resolved.drop("n"), allowMissingColumns=True)


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's key (``own``) and ``payload``, plus the ``original`` key for duplicates."""
    url = coalesce(nullif(col("url").cast("string"), lit("")), lit("about:blank"))
    for character in "\r\n ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page_key = struct(col("page_id").cast("long").alias("page_id"), url.alias("url"))
    keyed = pages.select(page_key.alias("own"), payload.alias("payload")).withColumn(
        "content", content_hash(col("payload"))
    )
    duplicates = checkpointed(
        keyed.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("own").alias("original"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    is_duplicate = ~col("original.page_id").eqNullSafe(col("own.page_id"))
    joined = skew_aware_join(keyed, duplicates, "content", "left", spread_by="own")
    return joined.withColumn("original", when(is_duplicate, col("original")))


def _format_records(pages: DataFrame, captured_at: str) -> DataFrame:
    """Serialize pages to WARC, returning ``record_id``, ``page_id`` and the ``record`` bytes."""

    def build_record_id(key_col: str) -> Column:
        digest = md5(concat(to_json(key_col), F.hex("content")))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    is_revisit = col("original").isNotNull()
    http_header = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        length("payload").cast("string"),
        lit(_BLANK_LINE.decode()),
    ).cast("binary")
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("own.url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": build_record_id("original"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, captured_at),
        "Page-ID": col("own.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    record = concat(warc_header, lit(_BLANK_LINE), http_header, body, lit(_BLANK_LINE))
    with_ids = pages.withColumn("record_id", build_record_id("own"))
    return with_ids.select("record_id", "own.page_id", record.alias("record"))


def _write_bundle(
    records: Iterator[dict],
    bundles_uri: str,
    frame_bytes: int,
    bundle_bytes: int,
    level: int,
) -> pa.RecordBatch:
    """Write records until the bundle is full, and return their index rows."""
    filesystem, bundles_dir = fs.FileSystem.from_uri(bundles_uri)
    filesystem.create_dir(bundles_dir)
    temp_path = f"{bundles_dir}/.{uuid.uuid4().hex}.open"
    entries = []
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        writer = SeekableWriter(sink, frame_bytes, level)
        for row in records:
            position = writer.append(row["record"])
            entries.append(
                (row["record_id"], row["page_id"], *position, len(row["record"]))
            )
            if writer.size >= bundle_bytes or len(entries) >= _RECORDS_PER_BUNDLE:
                break
        writer.finish()
    name = f"{writer.digest.hexdigest()[:32]}.warc.zst"
    filesystem.move(temp_path, f"{bundles_dir}/{name}")
    record_ids, page_ids, frames, offsets, lengths = map(
        list, zip(*entries, strict=True)
    )
    return pa.record_batch(
        {
            "record_id": record_ids,
            "page_id": pa.array(page_ids, pa.int64()),
            "bundle": [name] * len(entries),
            "frame": frames,
            "offset": offsets,
            "length": lengths,
        }
    )


def _fetch_records(entries: Iterator[dict], bundles_uri: str) -> Iterator[bytes]:
    """Yield the record for each index entry. Expects entries sorted by bundle and frame."""
    filesystem, bundles_dir = fs.FileSystem.from_uri(bundles_uri)
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        with filesystem.open_input_file(f"{bundles_dir}/{bundle}") as source:
            reader = SeekableReader(source)
            for frame, frame_entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.frame(frame)
                for entry in frame_entries:
                    yield content[entry["offset"] : entry["offset"] + entry["length"]]
