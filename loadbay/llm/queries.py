"""Queries that run the LLM operators on a corpus directory, with DuckDB reference SQL for some.

A corpus directory contains the Parquet tables ``documents``, ``labels`` and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from loadbay.llm import (
    exact_dedup,
    jaccard_join,
    nearest,
    packing,
    quality,
    sharding,
    substring_dedup,
    suffix_dedup,
)
from loadbay.llm.bpe import BytePairCodec
from loadbay.llm.documents import text_bytes

SHARDS = 16
FOLDS = 5
NEIGHBOURS, QUERY_EVERY, QUANTISATION = 5, 50, 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id kept by exact deduplication and the normalized text hash for each document."""
    marked = exact_dedup.mark_exact_duplicates(_read_texts(spark, data_dir))
    digest = sha2(exact_dedup.normalize_whitespace(col("text")), 256).alias(
        "text_sha256"
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id) = 1 AS kept, sha256(normal) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
    FROM documents
)
WINDOW copies AS (PARTITION BY normal)
"""


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    return jaccard_join.cluster_near_duplicates(_read_texts(spark, data_dir))


NEAR_COPY_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, shingles
    FROM (
        SELECT doc_id, list_distinct([
            array_to_string(words[i + 1 : i + 5], ' ')
            FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
        FROM worded
    )
), held AS MATERIALIZED (
    SELECT doc_id, size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, size
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of the token ids and decoded bytes."""
    codec = BytePairCodec.from_file()
    return codec.decode(codec.encode(_read_texts(spark, data_dir))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicates of earlier paragraphs and passages removed."""
    span_lengths = transform("spans", lambda span: span["stop"] - span["start"])
    return substring_dedup.find_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        aggregate(span_lengths, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed_words"
        ),
        size("spans").cast("long").alias("n_spans"),
        col("kept_text").alias("text"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(_read_texts(spark, data_dir))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a checksum."""
    pieces = packing.tokenize_and_split(docs)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained without the held-out fold's labels."""
    docs = _read_texts(spark, data_dir)
    scored = fit_quality_model(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit a quality model on the labels outside the held-out fold."""
    return quality.fit_to_labels(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte windows and hash the remainder."""
    n_bytes = octet_length(text_bytes()).cast("long")
    return suffix_dedup.find_repeated_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


REPEATED_BYTES_SQL = """
WITH texts AS MATERIALIZED (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
), places AS (
    SELECT doc_id, place, place + 199 <= n_bytes AS is_whole, bytes[place : place + 199] AS ahead
    FROM (SELECT *, unnest(generate_series(1, n_bytes)) AS place FROM texts)
), judged AS (
    SELECT doc_id, place, hex(ahead[1:1]) AS byte,
        is_whole AND count(*) OVER (PARTITION BY md5_number(ahead)) > 1 AS repeats
    FROM places
), covered AS (
    SELECT *, bool_or(repeats) OVER (along ROWS 199 PRECEDING) AS removed,
        bool_or(repeats) OVER (along ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS continues
    FROM judged WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND continues IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id, n_bytes
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th embedding by quantized inner product."""
    vector = nearest.quantize(col("embedding"), QUANTISATION).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return nearest.top_k(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best)::INT AS rank, vec_id, score
FROM scored WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER best <= 5
"""


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, with shard row counts differing by at most one."""
    summary = _read_texts(spark, data_dir).select(
        "doc_id",
        (octet_length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded = sharding.assign_shards(summary, SHARDS, tie_break=["text_crc32"])
    return sharded.withColumn("grown_shard", lit(None).cast("int"))
