"""WARC round-trip tests and tests on hand-built archives. The archives are synthetic, some deliberately corrupt."""

import gzip
import random
import tracemalloc
import zlib

import pytest

from roadtoll.errors import MissingInputError
from roadtoll.llm import warc
from roadtoll.llm.storage import store
from roadtoll.llm.warc_format import (
    decode_chunks,
    encode_chunks,
    read_records,
    sha1_base32,
)
from tests.helpers import assert_same_rows, frame, rows
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string, digest int"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding:  Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;note=x\r\nhello\r\nA\r\n, my world\r\n0\r\nExpires: never\r\n\r\n"
)


def record(block, **fields):
    headers = "".join(
        f"{name.replace('_', '-')}: {value}\r\n"
        for name, value in fields.items()
        if value
    )
    return (
        f"WARC/1.0\r\n{headers}Content-Length:\r\n {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_response_record(record_id, block, **fields):
    return record(
        block,
        WARC_Type="response",
        warc_record_id=record_id,
        Content_Type="application/http",
        **fields,
    )


def make_segment_records(record_id, total=len(CHUNKED_RESPONSE)):
    """Split the response into 13 segment records, enough for numeric and lexicographic order to differ."""
    first, *rest = [
        CHUNKED_RESPONSE[start : start + 8]
        for start in range(0, len(CHUNKED_RESPONSE), 8)
    ]
    common_fields = {"WARC_Type": "continuation", "WARC_Segment_Origin_ID": record_id}
    return [
        make_response_record(record_id, first, WARC_Segment_Number=1),
        *[
            record(block, **common_fields, WARC_Segment_Number=number)
            for number, block in enumerate(rest[:-1], 2)
        ],
        record(
            rest[-1],
            **common_fields,
            WARC_Segment_Number=len(rest) + 1,
            WARC_Segment_Total_Length=total,
        ),
    ]


def test_pages_round_trip_byte_for_byte(spark, tmp_path):
    tricky_html = "0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0é\N{KANGAROO}" * 30
    responses = [
        (1, "http://a/", tricky_html),
        (2, None, None),
        (3, "", generate_text(3, 20_000)),
        (None, "http://b/", "x"),
    ]
    responses += [(-4, "http://c/", generate_text(4, 100))] * 2
    revisits = {
        (5, "http://d/", tricky_html): 1,
        (None, None, tricky_html): 1,
        (1, "http://z/", tricky_html): 1,
        (6, "u", ""): 2,
    }
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [
            (*page, 0)
            for page in [*responses, *revisits, (7, "a b\r\nWARC-Type: x", "y")]
        ],
    )
    crawl_dir = tmp_path / "crawl"
    warc.write_archives(
        pages_df.repartition(3),
        str(crawl_dir),
        layout=warc.ArchiveLayout(300, 70, records_per_file=40),
    )

    records_df = warc.resolve_revisits(
        store(warc.read_archives(spark, str(crawl_dir))), ["payload", "payload_digest"]
    )
    expected = [
        (page, "response", None)
        for page in [*responses, (7, "a%20b%0D%0AWARC-Type:%20x", "y")]
    ]
    expected += [(page, "revisit", refers_to) for page, refers_to in revisits.items()]
    assert_same_rows(
        rows(
            records_df.select(
                "page_id",
                "url",
                "payload",
                "payload_digest",
                "record_type",
                "refers_to",
                "problem",
            )
        ),
        [
            (
                page_id,
                url,
                (html or "").encode(),
                sha1_base32((html or "").encode()),
                record_type,
                refers_to,
                None,
            )
            for (page_id, url, html), record_type, refers_to in expected
        ],
    )
    contents = [
        gzip.decompress(path.read_bytes())
        for path in crawl_dir.glob(f"{warc.PARTS_FOLDER}/part-*")
    ]
    assert len(contents) > 10
    assert all(
        content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        for content in contents
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(n, "u", html, 0) for n, html in enumerate(["ab", "ab", "abc", "abc"])],
    )
    warc.write_archives(pages_df, str(tmp_path / "crawl"), min_revisit_bytes=3)
    revisits_df = warc.read_archives(spark, str(tmp_path / "crawl")).filter(
        "record_type = 'revisit'"
    )
    assert rows(revisits_df.select("page_id")) == [(3,)]


def test_reassembles_out_of_order_segments_and_reports_each_problem(spark, tmp_path):
    raw_records = [
        *make_segment_records("whole"),
        *make_segment_records("whole")[3:5],
        *make_segment_records("headless")[1:],
        *make_segment_records("gap")[:4],
        *make_segment_records("gap")[5:],
        *make_segment_records("unfinished")[:-1],
        *make_segment_records("short", total=999),
        *make_segment_records("disputed"),
        make_segment_records("disputed")[1].replace(b"200 OK", b"404 NO"),
        make_response_record("plain", b"HTTP/1.0 200 OK\r\n\r\n5\r\n"),
        make_response_record("cut chunk", CHUNKED_HEADERS + b"9\r\nhello\r\n0\r\n\r\n"),
        make_response_record(
            "altered",
            CHUNKED_RESPONSE,
            WARC_Payload_Digest=f"sha1:{sha1_base32(b'other')}",
        ),
    ]
    random.Random(10).shuffle(raw_records)
    members = [gzip.compress(raw_record) for raw_record in raw_records[2::3]]
    (tmp_path / "plain.warc").write_bytes(
        make_response_record("overlong", b"x").replace(b" 1\r", b" 7\r")
        + b"".join(raw_records[::3])
    )
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(b"".join(raw_records[1::3])))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join([*members[:5], members[0][:30], *members[5:]])
    )

    actual = rows(
        warc.read_archives(spark, str(tmp_path)).select(
            "record_id", "problem", "payload"
        )
    )
    assert_same_rows(
        actual,
        [
            ("whole", None, b"hello, my world"),
            ("headless", "no_first_segment", None),
            ("gap", "missing_segment", None),
            ("unfinished", "missing_segment", None),
            ("short", "wrong_length", None),
            ("disputed", "conflicting_segments", None),
            ("plain", None, b"5\r\n"),
            ("cut chunk", "broken_framing", None),
            ("altered", "wrong_digest", b"hello, my world"),
            *[(None, "damaged", None)] * 2,
        ],
    )


def test_many_conflicting_segments_are_not_collected_into_one_record(spark, tmp_path):
    conflicting = [
        make_segment_records("disputed")[1].replace(b"200 OK", b"%06d" % n)
        for n in range(3000)
    ]
    orphans = [record(b"%d" % n, WARC_Type="continuation") for n in range(3000)]
    (tmp_path / "rivals.warc").write_bytes(
        b"".join([*make_segment_records("disputed"), *conflicting, *orphans])
    )
    actual = rows(
        warc.read_archives(spark, str(tmp_path)).select(
            "record_id", "problem", "n_segments"
        )
    )
    expected = [
        ("disputed", "conflicting_segments", len(make_segment_records("disputed"))),
        (None, "no_first_segment", 1),
    ]
    assert_same_rows(actual, expected)


def test_multi_split_files_preserve_blocks_containing_delimiter_bytes(spark, tmp_path):
    blocks = [
        random.Random(n).randbytes(n * 40)
        + b"\x1f\x1f\x8b\x1f\x8b\x08WWARC/WARC/1.1\r\n"
        for n in range(60)
    ]
    raw_records = [record(block, WARC_Type="resource") for block in blocks]
    (tmp_path / "plain.warc").write_bytes(b"".join(raw_records) + b"WARC/")
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(raw, 0) for raw in raw_records) + b"\x1f\x8b"
    )
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    actual = rows(warc.read_raw_records(session, str(tmp_path)).select("block"))
    assert_same_rows(actual, [(block,) for block in [*blocks, None]] * 2)


@pytest.mark.parametrize("piece_bytes", [1, 2, 5, 64, 10**6])
def test_parsing_and_corruption_detection_are_independent_of_chunk_size(piece_bytes):
    def read_blocks(*parts):
        content = b"".join(parts)
        chunks = (
            content[start : start + piece_bytes]
            for start in range(0, len(content), piece_bytes)
        )
        return [parsed and parsed.block for parsed in read_records(chunks)]

    a, b, c = (record(block) for block in (b"a", b"b", b"c"))
    gzip_a, gzip_b, gzip_c = map(gzip.compress, (a, b, c))
    assert read_blocks(a, b"junk", b, c[:-1]) == [b"a", None, b"b", None]
    assert read_blocks(gzip_a, gzip_b[:-8], bytes(8), gzip_c, gzip_a[:-1]) == [
        b"a",
        None,
        b"c",
        None,
    ]
    assert read_blocks(gzip_a[:25], gzip_b, gzip_c) == [None, b"b", b"c"]
    assert read_blocks(gzip.compress(a + b + c)[:-1]) == [b"a", b"b", None]


@pytest.mark.parametrize("layout", ["plain", "members", "solid"])
def test_peak_read_memory_is_far_below_file_size(layout):
    raw_record = record(random.Random(1).randbytes(50_000))
    compressor = zlib.compressobj(0, wbits=31)
    encode = {
        "plain": bytes,
        "members": lambda data: gzip.compress(data, 0),
        "solid": compressor.compress,
    }[layout]

    def iter_chunks():
        yield from (encode(raw_record) for _ in range(2000))
        yield compressor.flush() if layout == "solid" else b""

    tracemalloc.start()
    try:
        assert [len(parsed.block) for parsed in read_records(iter_chunks())] == [
            50_000
        ] * 2000
        assert tracemalloc.get_traced_memory()[1] < 15_000_000
    finally:
        tracemalloc.stop()


def test_rejects_incomplete_write_and_ignores_unrelated_text_files(spark, tmp_path):
    crawl_dir = tmp_path / "2025" / "a crawl"
    warc.write_archives(
        frame(spark, PAGES_SCHEMA, [(1, "http://example.org/", "x")]), str(crawl_dir)
    )
    (crawl_dir / "part-of-the-notes.txt").write_text("no archive")
    assert rows(
        warc.read_archives(spark, str(tmp_path)).select("page_id", "problem")
    ) == [(1, None)]
    (crawl_dir / warc.PARTS_FOLDER / "_SUCCESS").unlink()
    for input_dir in (crawl_dir, tmp_path):
        with pytest.raises(MissingInputError):
            warc.read_archives(spark, str(input_dir))


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(frame(spark, PAGES_SCHEMA, []), str(tmp_path / "crawl"))
    assert rows(warc.read_archives(spark, str(tmp_path / "crawl"))) == []


@pytest.mark.parametrize("size", [0, 1, 15, 16, 17, 1000])
def test_chunked_encoding_round_trips_and_detects_truncation(size):
    payload = random.Random(size).randbytes(size)
    body = encode_chunks(payload, 16)
    assert decode_chunks(body) == payload
    assert decode_chunks(body[:-5]) is None
