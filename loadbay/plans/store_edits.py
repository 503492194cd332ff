"""Import manual store edits into the warehouse so that the next sync does not overwrite them."""

import logging
from collections.abc import Mapping
from functools import reduce
from time import time_ns

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from loadbay import employees
from loadbay.sources.schemas import align_to_schema
from loadbay.sources.stores import Store
from loadbay.sources.tables import Table
from loadbay.workspace import materialize

log = logging.getLogger(__name__)


def import_edits(
    stores: Mapping[str, Store], warehouse: Table, review_table: Table
) -> DataFrame:
    """Append store rows that are absent from the warehouse's history as a single new load.

    Returns each distinct edit with its ``origin``, a store's name or ``both``, and its ``outcome``:
    ``new``, ``changed`` or, if the stores edited one id differently, ``conflict``. Conflicts are
    not appended; they overwrite ``review_table``. The stores are not modified.
    """
    warehouse_df = warehouse.read()
    edits = materialize(_find_edits(stores, warehouse_df))
    is_conflict = col("outcome") == "conflict"
    conflict_count = review_table.replace(edits.filter(is_conflict))

    accepted = edits.filter(~is_conflict)
    if not accepted.isEmpty():
        max_load_id, latest_micros = warehouse_df.agg(
            F.max("load_id"), unix_micros(F.max("loaded_at"))
        ).first()
        load_columns = {
            "load_id": lit((max_load_id or 0) + 1),
            "loaded_at": timestamp_micros(
                lit(max(time_ns() // 1000, (latest_micros or 0) + 1))
            ),
        }
        rows_written = warehouse.append(
            align_to_schema(accepted.withColumns(load_columns), warehouse_df.schema)
        )
        log.info(
            "appended %d edits to %s; %d are left for review",
            rows_written,
            warehouse,
            conflict_count,
        )
    return edits


def _find_edits(stores: Mapping[str, Store], warehouse: DataFrame) -> DataFrame:
    """Find and classify store rows with no exact match in the warehouse.

    Grouping by all columns spreads a hot id across partitions and removes its duplicates early.
    """

    def tag_with_store(df: DataFrame, store_name: str | None) -> DataFrame:
        return align_to_schema(df, employees.SCHEMA).withColumn(
            "store", lit(store_name).cast("string")
        )

    store_dfs = (tag_with_store(store.read(), name) for name, store in stores.items())
    origin = when(count("store") > 1, "both").otherwise(F.min("store")).alias("origin")
    edits = (
        reduce(DataFrame.union, store_dfs, tag_with_store(warehouse, None))
        .groupBy(*employees.COLUMNS)
        .agg(origin, bool_and(col("store").isNotNull()).alias("is_edit"))
        .filter("is_edit")
    )
    known_ids = warehouse.select("id").distinct().withColumn("is_known", lit(True))
    outcome = (
        when(count("*").over(Window.partitionBy("id")) > 1, "conflict")
        .when(col("is_known"), "changed")
        .otherwise("new")
    )
    return edits.join(known_ids, "id", "left").select(
        *employees.COLUMNS, "origin", outcome.alias("outcome")
    )
