"""Write web pages to WARC archives and read them back, reassembling segmented records.

A long response is stored as an initial record plus numbered continuation records, which may be spread
across files in any order. The reader groups segments by origin id, sorts them, validates them against
the declared total length, and decodes the chunked transfer encoding. Unsegmented records are not
shuffled, and files are streamed, so they can be of any size.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll import folders
from roadtoll.errors import MissingInputError
from roadtoll.llm import warc_format
from roadtoll.llm.batches import SLICE_BYTES, BatchColumns, map_batches, slice_batches
from roadtoll.llm.expressions import concat_bytes, or_empty, text_digest
from roadtoll.llm.storage import frugally
from roadtoll.operators.joins import lookup_join, skew_safe_join
from roadtoll.operators.unions import union_all

ARCHIVE_SUFFIX = ".warc.gz"

# Spark commits text files as part-*.txt. Part files in a folder with this name are read as .warc.gz archives.
PARTS_FOLDER = "warc-parts"
_PART_SUFFIX = ".txt"

UNKNOWN_URL = "about:invalid"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_RECORDS_PER_BATCH = 512
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"

# Magic bytes that start a gzip member or an uncompressed record, used as the delimiter for each file type.
_MAGIC_BYTES = {
    ARCHIVE_SUFFIX: b"\x1f\x8b",
    _PART_SUFFIX: b"\x1f\x8b",
    ".warc": b"WARC/",
}

# Raw record columns, mapped to the WARC header fields they are read from.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
_NUMERIC_FIELDS = {
    "page_id": "page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}

# Columns that a reassembled record inherits from its first segment.
_HEADER_COLUMNS = [
    "file",
    "page_id",
    *[name for name in _TEXT_FIELDS if name != "origin_id"],
]


@dataclass(frozen=True)
class ArchiveLayout:
    """Segmentation, chunking and compression settings. Each file holds at most ``records_per_file`` segments."""

    segment_bytes: int = 8 * 1024
    chunk_bytes: int = 4 * 1024
    records_per_file: int = 8192
    compression_level: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.segment_bytes <= 2**23:
            raise ValueError("A segment holds from 1 byte to 8 MiB")


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _build_page_records(
    page: dict, date: str, layout: ArchiveLayout
) -> Iterator[tuple[dict, bytes]]:
    record_id = _record_id(page["page_id"], page["url"], page["digest"])
    url = (
        UNKNOWN_URL
        if page["url"] is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"])
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "revisit" if page["is_revisit"] else "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{warc_format.sha1_base32(page['payload'])}",
    }
    if page["is_revisit"]:
        original_id = _record_id(page["first_id"], page["first_url"], page["digest"])
        yield fields | {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }, _HTTP_RESPONSE_HEADER
        return

    block = _HTTP_RESPONSE_HEADER + warc_format.encode_chunks(
        page["payload"], layout.chunk_bytes
    )
    segments = [
        block[start : start + layout.segment_bytes]
        for start in range(0, len(block), layout.segment_bytes)
    ]
    yield fields | {"WARC-Segment-Number": 1 if len(segments) > 1 else None}, segments[
        0
    ]
    for number, segment in enumerate(segments[1:], start=2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(record_id, number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if number == len(segments) else None
            ),
        }
        yield continuation, segment


def _encode_pages(
    batches: Iterator[pa.RecordBatch], date: str, layout: ArchiveLayout
) -> Iterator[BatchColumns]:
    for batch in slice_batches(batches, "payload"):
        records = (
            record
            for page in batch.to_pylist()
            for record in _build_page_records(page, date, layout)
        )
        members = (
            warc_format.encode_record(*record, layout.compression_level)
            for record in records
        )
        yield [
            [
                (
                    member[:-1]
                    if member[-1] == 0
                    else member + warc_format.EMPTY_GZIP_MEMBER[:-1]
                )
                for member in members
            ]
        ]


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
    crawled_at: datetime | None = None,
) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by id and then
    URL (nulls last) is written as a response, and the others as revisits of it. Duplicate rows produce
    duplicate records with the same record id. Null HTML becomes an empty payload, and a null id or URL
    is read back as null. Spaces and control characters in URLs are percent-encoded. Other columns are
    ignored, and empty input produces no records. The output files are standard gzipped archives that
    keep their Spark part-file names.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        text_digest("html").alias("digest"),
        or_empty("html").cast("binary").alias("payload"),
    )
    sort_key = F.struct(
        F.isnull("page_id").alias("no_id"),
        "page_id",
        F.isnull("url").alias("no_url"),
        "url",
    )
    candidates = rows.filter(F.length("payload") >= min_revisit_bytes).select(
        "digest", sort_key.alias("order")
    )
    originals = candidates.groupBy("digest").agg(
        F.min("order").alias("first"), F.count("*").alias("copies")
    )
    flagged = lookup_join(rows, originals.filter("copies > 1"), ["digest"]).select(
        *rows.columns,
        F.col("first.page_id").alias("first_id"),
        F.col("first.url").alias("first_url"),
        F.coalesce(sort_key != F.col("first"), F.lit(False)).alias("is_revisit"),
    )
    date = (
        (crawled_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = map_batches(
        flagged, partial(_encode_pages, date=date, layout=layout), "member binary"
    )

    # Spark's text writer commits files safely on any file system, but appends a line separator to
    # each value. Members are encoded without their trailing zero byte, and the separator restores it.
    options = {
        "maxRecordsPerFile": layout.records_per_file,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    writer = members.select(F.col("member").cast("string")).write.options(**options)
    with frugally(spark):
        writer.text(
            folders.child(folder, PARTS_FOLDER), compression="none", lineSep="\0"
        )


def _is_part_file() -> Column:
    return F.col("_metadata.file_path").rlike(rf"/{PARTS_FOLDER}/part-[^/]*\z")


def _check_writes_complete(spark: SparkSession, folder: str) -> None:
    """Raise if the folder or any subfolder holds an incomplete write. The check runs per folder, not per file."""
    files = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter=f"*{_PART_SUFFIX}"
    )
    parent_folders = (
        files.filter(_is_part_file())
        .select(F.regexp_replace("path", r"/[^/]*\z", ""))
        .distinct()
    )
    for parts_folder in [
        *folders.find(spark, folder, PARTS_FOLDER),
        *(row[0] for row in parent_folders.collect()),
    ]:
        if not folders.is_complete(spark, parts_folder):
            raise MissingInputError(
                f"The archives in {parts_folder} were not written to their end"
            )


def _read_file_chunks(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read each file as raw chunks delimited by its ``_MAGIC_BYTES``, in order and within a single task.

    Hadoop's pass-through codec prevents the text reader from splitting a file, and from decompressing
    it, which would fail the job on the first corrupt gzip member.
    """
    # The config key differs between Hadoop's plain and shaded builds.
    extension_key = getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION
    codec = {
        "io.compression.codecs": _PASSTHROUGH_CODEC,
        extension_key: suffix[suffix.rindex(".") :],
    }
    reader = spark.read.options(
        **codec,
        encoding="ISO-8859-1",
        recursiveFileLookup=True,
        pathGlobFilter=f"*{suffix}",
    )
    lines = reader.text(folder, lineSep=_MAGIC_BYTES[suffix].decode("ISO-8859-1"))
    archive_lines = lines.filter(_is_part_file()) if suffix == _PART_SUFFIX else lines
    return archive_lines.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "binary(value) AS piece"
    )


def _restore_magic_bytes(
    chunks: Iterable[bytes], opening: bytes, file_size: int
) -> Iterator[bytes]:
    """Restore the delimiters stripped by the text reader. Only the file size shows whether it ends with one."""
    position = 0
    for chunk in chunks:
        position += len(chunk) + len(opening)
        yield chunk + opening if position <= file_size else chunk


def _iter_file_records(
    batches: Iterator[pa.RecordBatch], opening: bytes
) -> Iterator[tuple[str, dict, bytes | None]]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(zero_copy_only=False) for column in batch))
    )
    for (path, size), file_rows in groupby(rows, itemgetter(0, 1)):
        for record in warc_format.read_records(
            _restore_magic_bytes(map(itemgetter(2), file_rows), opening, int(size))
        ):
            yield path, *(record or ({}, None))


def _next_record_batch(
    records: Iterator[tuple[str, dict, bytes | None]],
) -> Iterator[tuple[str, dict, bytes | None]]:
    batch_bytes = 0
    for path, fields, block in islice(records, _RECORDS_PER_BATCH):
        yield path, fields, block
        batch_bytes += len(block or b"")
        if batch_bytes >= SLICE_BYTES:
            return


def _parse_files(
    batches: Iterator[pa.RecordBatch], opening: bytes
) -> Iterator[BatchColumns]:
    records = _iter_file_records(batches, opening)
    while batch := list(_next_record_batch(records)):
        paths, headers, blocks = zip(*batch)
        yield [
            paths,
            *(
                [header.get(name) for header in headers]
                for name in _TEXT_FIELDS.values()
            ),
            *(
                [warc_format.parse_int64(header.get(name)) for header in headers]
                for name in _NUMERIC_FIELDS.values()
            ),
            blocks,
        ]


def read_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records from all ``.warc``, ``.warc.gz`` and archive part files under a folder.

    Corrupt data produces a row with a null ``block``. An incomplete write raises ``MissingInputError``.
    """
    _check_writes_complete(spark, folder)
    columns = [
        *(f"{name} string" for name in _TEXT_FIELDS),
        *(f"{name} bigint" for name in _NUMERIC_FIELDS),
    ]
    schema = f"file string, {', '.join(columns)}, block binary"
    return union_all(
        [
            map_batches(
                _read_file_chunks(spark, folder, suffix),
                partial(_parse_files, opening=opening),
                schema,
            )
            for suffix, opening in _MAGIC_BYTES.items()
        ]
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Reassemble segmented records from ``read_raw_records``, adding ``n_segments`` and ``problem`` columns.

    An invalid record has a null block and a ``problem`` of ``damaged``, ``no_first_segment``,
    ``conflicting_segments``, ``missing_segment`` or ``wrong_length``. Identical continuation records
    are deduplicated, while each copy of a first segment produces an output record.
    """
    is_continuation = F.col("record_type").eqNullSafe("continuation")
    is_segment = F.col("segment").isNotNull() | is_continuation
    unsegmented = records.filter(~is_segment).select(
        *_HEADER_COLUMNS,
        F.lit(1).alias("n_segments"),
        F.when(F.isnull("block"), "damaged").alias("problem"),
        "block",
    )

    origin = F.coalesce(
        F.when(is_continuation, F.col("origin_id")), F.col("record_id")
    ).alias("origin")
    header = F.when(~is_continuation, F.struct(*_HEADER_COLUMNS)).alias("head")
    part = F.struct("segment", "total_length", "block").alias("part")
    version = F.struct("total_length", F.sha2("block", 256)).alias("version")
    # Collapse duplicate and conflicting versions of each segment before grouping by record, so no
    # group is larger than the record itself.
    deduplicated = (
        records.filter(is_segment)
        .select(origin, "segment", part, version, "file", header)
        .groupBy("origin", "segment")
        .agg(
            *[F.min(name).alias(name) for name in ("part", "head", "file")],
            (F.min("version") != F.max("version")).alias("is_disputed"),
            F.count("head").alias("copies"),
        )
    )
    grouped = deduplicated.groupBy("origin").agg(
        F.sort_array(F.collect_list("part")).alias("parts"),
        F.bool_or("is_disputed").alias("is_disputed"),
        F.min("head").alias("head"),
        F.greatest(F.sum("copies"), F.lit(1)).alias("copies"),
        F.sum(F.length("part.block")).alias("length"),
        F.min("file").alias("file"),
    )
    numbers = F.col("parts.segment")
    total = F.element_at("parts", -1).total_length
    problem = (
        F.when(F.isnull("head"), "no_first_segment")
        .when(F.col("is_disputed"), "conflicting_segments")
        .when(
            (numbers != F.sequence(F.lit(1).cast("bigint"), F.size(numbers)))
            | F.isnull(total),
            "missing_segment",
        )
        .when(total != F.col("length"), "wrong_length")
    )
    fallbacks = {"file": F.col("file"), "record_id": F.col("origin")}
    reassembled = grouped.select(
        *[
            F.coalesce(F.col("head")[name], fallbacks.get(name, F.lit(None))).alias(
                name
            )
            for name in _HEADER_COLUMNS
        ],
        F.size(numbers).alias("n_segments"),
        problem.alias("problem"),
        F.when(F.isnull(problem), concat_bytes(F.col("parts.block"))).alias("block"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
    )
    return unsegmented.unionByName(reassembled.drop("copy"))


def _extract_payload(record: dict) -> tuple[str | None, bytes | None, str | None]:
    """Return a record's ``(problem, payload, payload_digest)``."""
    if record["problem"] or record["record_type"] == "revisit":
        return record["problem"], None, None
    is_http = (record["content_type"] or "").lower().startswith("application/http")
    payload = (
        warc_format.extract_http_payload(record["block"])
        if is_http
        else record["block"]
    )
    if payload is None:
        return "broken_framing", None, None
    digest = warc_format.sha1_base32(payload)
    declared = re.fullmatch(
        r"SHA1:([A-Z2-7]{32})", (record["declared_digest"] or "").upper()
    )
    return (
        "wrong_digest" if declared and declared[1] != digest else None,
        payload,
        digest,
    )


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
    for batch in slice_batches(batches, "block"):
        records = batch.select(
            ["problem", "record_type", "content_type", "declared_digest", "block"]
        ).to_pylist()
        yield [
            *batch.drop_columns(["problem", "block"]).columns,
            *zip(*map(_extract_payload, records)),
        ]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives under a folder into one row per record, with its ``payload`` and ``payload_digest``.

    No records are dropped, and corrupt data does not fail the job. Invalid records are flagged in
    ``problem`` with ``broken_framing``, ``wrong_digest`` or a value from ``reassemble_segments``.
    Revisits have a null payload until ``resolve_revisits`` fills it in.
    """
    records = reassemble_segments(read_raw_records(spark, folder))
    schema = records.drop("problem", "block").schema.toDDL()
    decoded = map_batches(
        records,
        _decode_blocks,
        f"{schema}, problem string, payload binary, payload_digest string",
    )
    return decoded.withColumn("url", F.nullif("url", F.lit(UNKNOWN_URL)))


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it references, and add that page's id as ``refers_to``.

    These columns are null if the response is not in ``records``. The input is scanned three times, so
    it should be materialized.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records.filter(
        "record_type = 'response' AND problem IS NULL"
    ).dropDuplicates(["record_id"])
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *columns
    )
    resolved = skew_safe_join(
        records.filter(is_revisit).drop(*columns), originals, ["refers_to_record"]
    )
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)
