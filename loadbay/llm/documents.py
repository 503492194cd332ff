"""Document keys and helpers for joining operator results back to the input rows.

A document is keyed by ``doc_id`` and ``variant``, a hash of its text, so rows with the same id but
different text do not receive each other's results. Rows with a null id have no valid key: they are
excluded from comparisons and returned unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

KEY = ["doc_id", "variant"]


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` and ``text``, with the text cast to binary."""
    return docs.select(*_key_columns(), text_bytes().alias("text"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null id."""
    return select_texts(docs).filter(col("doc_id").isNotNull())


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join at most one finding to each row, packing the original columns into the ``row`` struct."""
    return docs.select(pack_row(), *_key_columns()).join(
        disable_broadcast(findings), KEY, how
    )


def disable_broadcast(findings: DataFrame) -> DataFrame:
    """Hint a sort-merge join.

    Findings grow with the corpus, so small test runs should use the same join strategy as full runs.
    """
    return findings.hint("merge")


def pack_row() -> Column:
    """Pack all columns into the ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Expand the ``row`` struct, with ``results`` replacing same-named columns or appended at the end."""
    original_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in get_original_columns(rows)
    }
    # In a single projection, a result could resolve to an unpacked column instead of the
    # intermediate column of the same name.
    computed = rows.select(
        "row", *(result.alias(name) for name, result in results.items())
    )
    return computed.select(
        *(original_cols | {name: col(name) for name in results}).values()
    )


def replace_text(rows: DataFrame, new_text: Column) -> DataFrame:
    """Unpack rows, updating ``text`` and ``n_chars`` (if present) where ``new_text`` is not null."""
    updates = {"text": coalesce("new_text", "row.text")}
    if "n_chars" in get_original_columns(rows):
        length = F.length("new_text").try_cast(
            rows.schema["row"].dataType["n_chars"].dataType
        )
        updates["n_chars"] = coalesce(length, "row.n_chars")
    return unpack_row(rows.withColumn("new_text", new_text), **updates)


def get_original_columns(rows: DataFrame) -> list[str]:
    return rows.schema["row"].dataType.names


def _key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_bytes()).alias("variant"),
    ]
