"""Tests for WARC I/O and revisit resolution. All archives, hosts and corrupt data are synthetic."""

import gzip

from pyspark.sql.functions import col, lit

from loadbay.llm.revisits import canonicalize_url, resolve_revisits
from loadbay.llm.warc import RECORD_FIELDS, read_warc, write_warc
from tests.support import (
    NON_UTC_TIME_ZONE,
    NO_BROADCAST,
    NO_PARTITION_COALESCING,
    assert_rows,
    at,
    make_df,
    get_max_partition_fraction,
    collect_rows,
    settings,
)

PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def listed(headers):
    return [{"name": name, "value": value} for name, value in headers]


def response(record_id, url, hour, *headers, status=200, truncated=None, body=None):
    date = at(hours=hour)
    body = body or record_id.encode()
    return (
        record_id,
        "response",
        url,
        None,
        truncated,
        date,
        status,
        listed(headers),
        body,
    )


def revisit(record_id, url, hour, *headers, profile=PROFILE):
    return (
        record_id,
        "revisit",
        url,
        profile,
        None,
        hour and at(hours=hour),
        304,
        listed(headers),
        b"",
    )


def resolved(spark, records):
    conflicting_columns = dict.fromkeys(
        ["capture", "salt", "outcome", "fresh"], lit("own")
    )
    return resolve_revisits(
        make_df(spark, records, RECORD_FIELDS).withColumns(conflicting_columns)
    )


def test_canonicalizes_urls(spark):
    cases = [
        (
            "HTTP://User@Example.COM:80?b=2&utm_source=x&a=1#top",
            "http://example.com/?a=1&b=2",
        ),
        ("https://example.com:443/A/?", "https://example.com/A/"),
        ("https://example.com:80/a", "https://example.com:80/a"),
        (" dns:example.com ", "dns:example.com"),
        (None, None),
    ]
    urls_df = make_df(spark, cases, "url string, expected string")
    assert_rows(urls_df.select("url", canonicalize_url(col("url"))), cases)


def test_revisit_resolves_to_latest_prior_full_response_when_validators_match(spark):
    url = "http://example.com/"
    etag = ("ETag", '"2"')
    last_modified = ("Last-Modified", "Monday")
    records = [
        response("old", url, 2, ("ETag", 'W/"1"')),
        *[response("new", url, 4, etag, last_modified)] * 2,
        response("lesser id", url, 4, etag),
        response("error", url, 5, etag, status=500),
        response("cut", url, 6, etag, truncated="length"),
        response("nowhere", None, 1, etag),
        revisit("other profile", url, 9, profile="identical-payload-digest"),
        (None,) * 9,
    ]
    cases = [
        (revisit("same moment", url, 2), "no_earlier_response", None),
        (revisit("weak", url, 3, ("etag", 'W/"1"')), "resolved", "old"),
        (
            revisit("strong against weak", url, 3, ("etag", '"1"')),
            "validator_mismatch",
            "old",
        ),
        *[(revisit("respelt", "HTTP://example.com#a", 7, etag), "resolved", "new")] * 2,
        (revisit("weak against strong", url, 7, ("etag", 'W/"2"')), "resolved", "new"),
        (
            revisit("stale tag", url, 7, ("etag", 'W/"1"'), last_modified),
            "validator_mismatch",
            "new",
        ),
        (revisit("by date", url, 7, last_modified), "resolved", "new"),
        (
            revisit("other date", url, 7, ("last-modified", "Friday")),
            "validator_mismatch",
            "new",
        ),
        ((*revisit(None, url, 7)[:6], None, None, None), "unvalidated", "new"),
        (revisit("no url", None, 7, etag), "no_earlier_response", None),
        (revisit("no date", url, None, etag), "no_earlier_response", None),
    ]
    result = resolved(spark, records + [record for record, *_ in cases])
    expected = [
        (
            record[0],
            outcome,
            origin_id,
            origin_id.encode() if outcome.endswith("ed") else None,
        )
        for record, outcome, origin_id in cases
    ]
    assert_rows(result.select("record_id", "outcome", "origin_id", "body"), expected)


def test_only_permitted_headers_are_merged(spark):
    stored = [
        ("Content-Length", "3"),
        ("Vary", "a"),
        ("Vary", "b"),
        ("X-Hop", "1"),
        ("Age", "9"),
    ]
    updates = [
        ("content-length", "0"),
        ("VARY", "c"),
        ("Connection", "close, x-hop"),
        ("X-Hop", "2"),
    ]
    records = [
        response("one", "u", 1, *stored),
        revisit("two", "u", 2, *updates, ("Expires", "0")),
    ]
    merged = [stored[0], *stored[3:], ("VARY", "c"), ("Expires", "0")]
    assert collect_rows(resolved(spark, records).select("headers")) == [
        (listed(merged),)
    ]


def test_skewed_url_is_spread_across_partitions(spark):
    records = [response("early", "hot", 0), response("late", "hot", 1900)]
    records += [revisit(str(hour), "hot", hour) for hour in range(1, 2000)]
    with settings(spark, NO_BROADCAST | NO_PARTITION_COALESCING):
        result = resolved(spark, records)
        expected = [
            (str(hour), b"late" if hour > 1900 else b"early") for hour in range(1, 2000)
        ]
        assert_rows(result.select("record_id", "body"), expected)
        assert get_max_partition_fraction(result.filter(col("body").isNotNull())) < 0.4


def test_warc_round_trip_preserves_records(spark, tmp_path, small_batches):
    nested_warc = b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\xff\x00\r\n"
    records = [
        response(f"<{n}>", "u", n / 7, ("A", "é: b"), body=nested_warc * n)
        for n in range(60)
    ]
    records += [
        response("big", "u", 1, body=b"\xfe" * 3_000_000),
        revisit(None, None, None),
    ]
    records += [
        ("info", "warcinfo", None, None, None, at(), None, None, b"software: none")
    ]
    with settings(spark, NON_UTC_TIME_ZONE):
        write_warc(make_df(spark, records, RECORD_FIELDS), str(tmp_path / "crawl"))
        actual = collect_rows(read_warc(spark, str(tmp_path / "crawl")))
    expected_by_id = {record[0]: record for record in records}
    assert (
        len(actual) == len(records)
        and {record[0]: record for record in actual} == expected_by_id
    )


def test_reads_uncompressed_multi_member_and_corrupt_archives(spark, tmp_path):
    def build_record(url, block, length=None):
        header = f"WARC/1.0\r\nwarc-target-uri: <{url}>\r\ncontent-length: {length or len(block)}"
        return header.encode() + b"\r\n\r\n" + block

    uncompressed = [
        build_record("a", b"one"),
        b"junk",
        b"WARC/1.0\r\nNo: length",
        build_record("b", b"tw", 3),
    ]
    (tmp_path / "plain.warc").write_bytes(b"\r\n\r\n".join(uncompressed))
    members = [
        build_record("c", b"HTTP/1.0 200 OK\nA: b\n\nthree"),
        build_record("d", b""),
    ]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(member + b"\r\n\r\n") for member in members)
    )
    result = read_warc(spark, str(tmp_path)).select(
        "url", "status", "truncated", "body"
    )
    expected = [("a", None, None, b"one"), ("b", None, "unspecified", b"tw")]
    assert_rows(result, [*expected, ("c", 200, None, b"three"), ("d", None, None, b"")])


def test_empty_archive_returns_no_rows(spark, tmp_path):
    write_warc(make_df(spark, [], RECORD_FIELDS), str(tmp_path / "crawl"))
    assert_rows(resolve_revisits(read_warc(spark, str(tmp_path / "crawl"))), [])
