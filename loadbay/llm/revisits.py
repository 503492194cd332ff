"""Resolve "not modified" revisit records in a web archive to their original content.

When a server returns 304, a crawler stores a revisit record without a body. Its content comes
from the latest earlier full response for the same URL, provided their validators match, and its
headers update the stored ones as in an HTTP cache (RFC 9111, sections 3.2 and 4.3.4).

Records are parsed once and materialized. The as-of join runs on a narrow projection, using range
buckets to spread a hot URL across tasks. Bodies are shuffled once, and responses with many
revisits are replicated for a salted join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from loadbay.operators.lookup import HotKeys
from loadbay.operators.running import with_range_buckets, with_running_aggregate
from loadbay.workspace import materialize, scratch_tables

# Headers that describe the stored bytes or a single connection, which a 304 must not update.
_NON_UPDATABLE_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "transfer-encoding",
    "upgrade",
)
_URL_PARTS = (
    r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
_TRACKING_PARAMETER = r"(?i)\A(utm_\w*|gclid|fbclid)(=|\z)"


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL. Values that are not absolute URLs are only trimmed.

    Lowercases the scheme and host and replaces an empty path with ``/``. Removes user info, the
    default port, the fragment and tracking parameters, and sorts the remaining parameters.
    """
    url = trim(url)
    scheme, host, path, query = (
        regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3, 4)
    )
    origin = lower(concat(scheme, lit("://"), host))
    origin = regexp_replace(origin, r"\A(?:(http://.*):80|(https://.*):443)\z", "$1$2")
    params = array_remove(split(query, "&"), "")
    filtered_params = F.filter(params, lambda param: ~param.rlike(_TRACKING_PARAMETER))
    query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
    canonical = concat_ws(
        "?", concat(origin, regexp_replace(path, r"\A\z", "/")), query
    )
    return when(scheme != "", canonical).otherwise(url)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each server-not-modified revisit among records as ``read_warc`` gives them.

    Returns ``record_id``, ``url`` (canonical), ``date``, ``outcome``, the ``origin_id`` and
    ``origin_date`` of the latest strictly earlier, untruncated 200 response, and the merged
    ``headers`` and that response's ``body``. Of responses at one moment, the greatest id counts.

    ``outcome`` is ``resolved``, or ``unvalidated`` if the revisit names no validator. Headers and
    body are null after ``validator_mismatch``, and after ``no_earlier_response``, which is also
    the outcome without a URL or a date. A repeated revisit gives a row each time; a repeated
    response counts once. An empty table gives no rows, and other columns are ignored.
    """
    classified = materialize(_classify_records(records))
    is_revisit = col("is_revisit")
    is_full = col("capture").isNotNull()
    index = classified.filter(is_revisit | is_full).select(
        "record_id",
        "url",
        "date",
        "capture",
        when(is_revisit, col("headers")).alias("fresh"),
    )
    with scratch_tables(records.sparkSession) as persist:
        revisits = materialize(_with_latest_capture(index, persist))
    responses = classified.filter(is_full).select(
        "capture", col("headers").alias("stored"), "body"
    )
    hot_keys = HotKeys(revisits, "capture")
    join_keys = ["capture", "salt"]
    joined = hot_keys.scatter(revisits).join(
        hot_keys.repeat(responses).dropDuplicates(join_keys), join_keys, "left"
    )

    is_usable = col("outcome").isin("resolved", "unvalidated")
    return _with_outcome(joined.withColumn("updated", _updated_header_names())).select(
        "record_id",
        "url",
        "date",
        "outcome",
        col("capture.record_id").alias("origin_id"),
        col("capture.date").alias("origin_date"),
        when(is_usable, _merged_headers()).alias("headers"),
        when(is_usable, col("body")).alias("body"),
    )


def _classify_records(records: DataFrame) -> DataFrame:
    """Flag revisits and give each full response a ``capture`` key that sorts by date."""
    is_revisit = (col("type") == "revisit") & col("profile").endswith(
        "/server-not-modified"
    )
    is_full = (
        (col("type") == "response") & (col("status") == 200) & col("truncated").isNull()
    )
    is_full &= col("url").isNotNull() & col("date").isNotNull()
    capture = struct("date", "record_id", xxhash64("headers", "body").alias("content"))
    return records.select(
        "record_id",
        canonicalize_url(col("url")).alias("url"),
        "date",
        "headers",
        is_revisit.alias("is_revisit"),
        when(is_full, capture).alias("capture"),
        when(is_full, col("body")).alias("body"),
    )


def _with_latest_capture(index: DataFrame, persist: Callable) -> DataFrame:
    """Return each revisit with the latest strictly earlier capture of its URL.

    Revisits have a null capture, so they sort before responses with the same timestamp.
    """
    order_cols = ["date", "capture", "record_id"]
    timeline = with_running_aggregate(
        with_range_buckets(index, "url", *order_cols, keep=persist),
        "latest",
        col("capture"),
        F.max,
        group=["url"],
        order=order_cols,
        block=col("range_no"),
    )
    revisits = timeline.filter(col("capture").isNull())
    return revisits.select(
        "record_id", "url", "date", "fresh", col("latest").alias("capture")
    )


def _header_values(headers: Column | str, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def _with_outcome(joined: DataFrame) -> DataFrame:
    """Add ``outcome`` by comparing ETags if both sides have one, otherwise Last-Modified dates.

    A weak ETag on the revisit also matches its stored strong form.
    """
    validators = {
        f"{side}_{kind}": get(_header_values(side, name), 0)
        for kind, name in (("tag", "etag"), ("date", "last-modified"))
        for side in ("fresh", "stored")
    }
    etag, stored_etag, last_modified, stored_last_modified = map(col, validators)
    etag_matches = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    outcome = (
        when(col("capture").isNull(), "no_earlier_response")
        .when(etag.isNull() & last_modified.isNull(), "unvalidated")
        .when(coalesce(etag_matches, last_modified == stored_last_modified), "resolved")
        .otherwise("validator_mismatch")
    )
    return joined.withColumns(validators).withColumn("outcome", outcome)


def _updated_header_names() -> Column:
    """Return the revisit's updatable header names, excluding any listed in ``Connection``."""
    fresh = coalesce("fresh", array())
    hop_by_hop = lower(array_join(_header_values(fresh, "connection"), ","))
    excluded = concat(
        lit(list(_NON_UPDATABLE_HEADERS)), split(replace(hop_by_hop, lit(" ")), ",")
    )
    return array_except(
        transform(fresh, lambda header: lower(header["name"])), excluded
    )


def _merged_headers() -> Column:
    """Return the stored headers that are not overridden, then the revisit's updatable headers."""
    fresh, stored = (coalesce(side, array()) for side in ("fresh", "stored"))

    def is_updated(header: Column) -> Column:
        return coalesce(array_contains("updated", lower(header["name"])), lit(False))

    return concat(
        F.filter(stored, lambda header: ~is_updated(header)),
        F.filter(fresh, is_updated),
    )
