"""Tests for seekable Zstandard bundles and the WARC round trip. The pages are synthetic."""

import io
import re
import struct
from collections import Counter
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from shelfscore.llm import warc
from shelfscore.llm.seekable import SeekableReader, SeekableWriter
from shelfscore.session import create_local_frame
from tests.llm.made_up import random_prose

SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "é" * 499 + "e"


def decompress_zstd(content):
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )


@pytest.fixture
def bundle():
    sink = io.BytesIO()
    writer = SeekableWriter(sink, frame_bytes=10, level=3)
    positions = [
        writer.append(record) for record in (b"abcd", b"efgh", b"a long record", b"z")
    ]
    writer.finish()
    assert positions == [(0, 0), (0, 4), (1, 0), (2, 0)]
    return sink.getvalue()


def test_bundle_is_valid_zstd_with_seek_table(bundle):
    assert decompress_zstd(bundle) == b"abcdefgha long recordz"
    assert struct.unpack("<IBI", bundle[-9:]) == (3, 0x80, 0x8F92EAB1)
    assert struct.unpack("<II", bundle[-53:-45]) == (0x184D2A5E, 45)


def test_detects_corruption_and_reads_intact_frames(bundle):
    reader = SeekableReader(io.BytesIO(bundle.replace(b"abcd", b"abXd")))
    assert reader.frame(1) == b"a long record"
    with pytest.raises(ValueError, match="frame 0"):
        reader.frame(0)
    for truncated in (bundle[:-1], bundle[-20:], b""):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(io.BytesIO(truncated))


@pytest.mark.parametrize("plan", ["as_on_a_cluster", "as_for_large_data"])
def test_archive_round_trip_preserves_pages(spark, tmp_path, request, plan):
    request.getfixturevalue(plan)
    rows = [
        (page_id, f"http://example.org/{page_id}", LARGE)
        for page_id in (*range(30), 29, None)
    ]
    rows += [
        (40, None, SMALL),
        (41, "a b\r\nWARC-Type: x", SMALL),
        (42, "u", None),
        (42, "u", None),
    ]
    rows += [(43, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (44, "u", random_prose(1, 200_000))]
    pages_df = create_local_frame(spark, rows, SCHEMA).withColumn("payload", lit(0))
    archive_dir = f"{tmp_path}/a b"
    index_df = warc.write_archive(
        pages_df.repartition(2), archive_dir, frame_bytes=2_000, bundle_bytes=1_500
    )
    records = warc.resolve_revisits(
        warc.read_records(index_df, archive_dir), "payload"
    ).collect()

    assert Counter((r.page_id, r.payload.decode()) for r in records) == Counter(
        (r[0], r[2] or "") for r in rows
    )
    revisits = {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys([*range(29), None], 29)
    urls = {row.page_id: row.url for row in records}
    assert (urls[3], urls[40], urls[41]) == (
        rows[3][1],
        "about:blank",
        "a%20b%0D%0AWARC-Type:%20x",
    )
    bundles = {path.name for path in Path(archive_dir, "bundles").iterdir()}
    assert (
        bundles == {entry.bundle for entry in index_df.collect()} and len(bundles) > 2
    )
    (record,) = warc.read_records(
        index_df.filter("page_id = 40"), archive_dir
    ).collect()
    assert record.payload.decode() == SMALL


def test_records_can_be_read_sequentially_by_content_length(spark, out):
    warc.write_archive(
        create_local_frame(spark, [(1, "u", LARGE), (2, "v", LARGE)], SCHEMA).coalesce(
            1
        ),
        out,
    )
    (path,) = Path(out, "bundles").glob("*.warc.zst")
    remaining = decompress_zstd(path.read_bytes())
    headers_by_type = {}
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        length = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        headers_by_type[fields["WARC-Type"]], remaining = (
            fields,
            remaining[length + 4 :],
        )
    assert (
        headers_by_type["revisit"]["WARC-Refers-To"]
        == headers_by_type["response"]["WARC-Record-ID"]
    )
    assert (
        headers_by_type["revisit"]["WARC-Payload-Digest"]
        == headers_by_type["response"]["WARC-Payload-Digest"]
    )


def test_writes_empty_archive_and_rejects_overwrite(spark, out):
    pages_df = create_local_frame(spark, [], SCHEMA)
    records_df = warc.read_records(warc.write_archive(pages_df, out), out)
    assert warc.resolve_revisits(records_df, "payload").isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archive(pages_df, out)
