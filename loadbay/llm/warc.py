"""Read and write web archives in the WARC format (ISO 28500), on any file system Spark supports.

Each record is a row with the ``RECORD_FIELDS`` schema. ``status``, ``headers`` and ``body`` come
from its HTTP message, and the body is not decoded. For a non-HTTP record, ``status`` and
``headers`` are null.
"""

import itertools
import operator
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    expr,
    format_string,
    get,
    instr,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from loadbay.llm.batches import MAX_SLICE_BYTES, Batches, byte_sizes, slice_by_size

RECORD_FIELDS = (
    "record_id string, type string, url string, profile string, truncated string, date timestamp, "
    "status int, headers array<struct<name: string, value: string>>, body binary"
)

# Maps each string column to its standard WARC header field.
_TEXT_FIELDS = {
    "record_id": "WARC-Record-ID",
    "type": "WARC-Type",
    "url": "WARC-Target-URI",
    "profile": "WARC-Profile",
    "truncated": "WARC-Truncated",
}
_BLANK_LINE = "\r\n\r\n"
_LIKELY_BOUNDARY = _BLANK_LINE + "WARC/"
_RECORD_HEAD = re.compile(rb"WARC/\d\.\d+\r\n(?:[^\r]++\r\n)++\r\n")
_CONTENT_LENGTH = re.compile(rb"\n(?i:Content-Length):[ \t]*(\d{1,18})[ \t]*\r")
_HTTP_HEAD = re.compile(rb"HTTP/\d.*(?:\n(?!\r?\n).*)*+(?:\n\r?\n)?")
_MAX_HEAD_BYTES = 2**16


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the ``.warc.gz`` and ``.warc`` files in a directory or glob pattern.

    Compressed files are streamed. An uncompressed file is read whole, so it must be under 2 GB.
    Bytes outside any record are skipped. A record cut off by end of file is marked ``truncated``.
    """
    # Spark never splits a gzip file, so a single task reads its fragments in order.
    file_id = xxhash64("_metadata.file_path").alias("file")
    gzip_df = spark.read.text(path, lineSep=_LIKELY_BOUNDARY, pathGlobFilter="*.gz")
    plain_df = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc").select(
        file_id, "content"
    )
    framed_df = plain_df.union(
        gzip_df.select(file_id, col("value").cast("binary"))
    ).mapInArrow(
        _frame_records, "head binary, http binary, body binary, cut_off boolean"
    )

    def extract_field(name: str) -> Column:
        pattern = rf"\A(?:[^\n]*+\n)+?(?i){name}:[ \t]*+([^\r]*[^\r \t])"
        return get(regexp_extract_all(col("head").cast("string"), lit(pattern)), 0)

    columns = {column: extract_field(name) for column, name in _TEXT_FIELDS.items()}
    columns["url"] = btrim(columns["url"], lit("<>"))
    columns["truncated"] = coalesce(
        columns["truncated"], when(col("cut_off"), "unspecified")
    )
    http_head = decode("http", "ISO-8859-1")
    return framed_df.select(
        *(value.alias(column) for column, value in columns.items()),
        extract_field("WARC-Date").try_cast("timestamp").alias("date"),
        regexp_extract(http_head, r"\A\S+ +(\d{3})", 1).try_cast("int").alias("status"),
        _parse_headers(http_head).alias("headers"),
        "body",
    )


def write_warc(
    records_df: DataFrame, path: str, compression_level: str = "BEST_SPEED"
) -> None:
    """Write one gzipped archive per task to a new directory. Null fields are omitted.

    ``compression_level`` is one of Hadoop's zlib levels, up to ``BEST_COMPRESSION``.
    """

    def format_header(name: Column, value: Column) -> Column:
        text = concat(name, lit(": "), value)
        return concat(replace(replace(text, lit("\r")), lit("\n")), lit("\r\n"))

    headers = transform(
        "headers", lambda header: format_header(header["name"], header["value"])
    )
    status_line = format_string("HTTP/1.1 %03d \r\n", "status")
    is_http = col("status").isNotNull()
    http_head = when(
        is_http, concat_ws("", status_line, headers, lit("\r\n"))
    ).otherwise("")
    encoded_head = encode(regexp_replace(http_head, r"[^\x00-\xFF]", "?"), "ISO-8859-1")
    block = concat(encoded_head, coalesce("body", lit(b"")))
    utc_time = expr(
        "timestampadd(MICROSECOND, unix_micros(date), TIMESTAMP_NTZ '1970-01-01')"
    )
    fields = {name: col(column) for column, name in _TEXT_FIELDS.items()} | {
        "WARC-Date": concat(translate(utc_time.cast("string"), " ", "T"), lit("Z")),
        "Content-Type": when(is_http, "application/http; msgtype=response"),
        "Content-Length": octet_length("block").cast("string"),
    }
    header_lines = [format_header(lit(name), value) for name, value in fields.items()]
    parts = lit("WARC/1.1\r\n"), *header_lines, lit("\r\n"), col("block").cast("string")
    serialized_df = records_df.withColumn("block", block).select(concat_ws("", *parts))
    writer = serialized_df.write.option("zlib.compress.level", compression_level)
    writer.text(path, compression="gzip", lineSep=_BLANK_LINE)


def _parse_headers(http_head: Column) -> Column:
    unfolded = regexp_replace(http_head, r"\r?\n[ \t]+", " ")
    lines = regexp_extract_all(unfolded, lit(r"\n([^:\r\n]+:[^\r\n]*)"))

    def parse_header(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(
            trim(substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    return transform(lines, parse_header)


def _frame_records(batches: Batches) -> Batches:
    def build_batch(records: list[tuple]) -> pa.RecordBatch:
        columns = map(pa.array, zip(*records), ["binary", "binary", "binary", "bool"])
        return pa.record_batch(list(columns), ["head", "http", "body", "cut_off"])

    fragments = (
        fragment
        for batch in batches
        for row_slice in slice_by_size(byte_sizes(batch["content"]), MAX_SLICE_BYTES)
        for fragment in zip(*batch[row_slice].to_pydict().values())
    )
    pending, pending_bytes = [], 0
    for _, file_fragments in itertools.groupby(fragments, operator.itemgetter(0)):
        for header, block, truncated in _iter_records(
            content for _, content in file_fragments
        ):
            http = _HTTP_HEAD.match(block)
            pending.append(
                (
                    header,
                    http and http[0],
                    block[http.end() if http else 0 :],
                    truncated,
                )
            )
            pending_bytes += len(header) + len(block)
            if pending_bytes >= MAX_SLICE_BYTES:
                yield build_batch(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield build_batch(pending)


def _iter_records(fragments: Iterable[bytes]) -> Iterator[tuple[bytes, bytes, bool]]:
    """Yield ``(header, block, truncated)`` per record, framing blocks by Content-Length only."""
    buffer, header, length = bytearray(), None, 0
    boundaries = itertools.chain([b""], itertools.repeat(_LIKELY_BOUNDARY.encode()))
    for boundary, fragment in zip(boundaries, fragments):
        buffer += boundary
        buffer += fragment
        while len(buffer) >= length:
            if header:
                yield header, bytes(buffer[:length]), False
                del buffer[:length]
                header, length = None, 0
            header_match = _RECORD_HEAD.search(buffer)
            if not header_match:
                del buffer[:-_MAX_HEAD_BYTES]
                break
            if length_match := _CONTENT_LENGTH.search(header_match[0]):
                header = header_match[0]
                length = int(length_match[1])
            del buffer[: header_match.end()]
    if header:
        yield header, bytes(buffer), True
