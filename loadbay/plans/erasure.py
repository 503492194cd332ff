"""Erase the requested people from every table so that reruns cannot restore their data."""

import logging
from collections.abc import Collection, Iterable, Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, substring_index

from loadbay import employees
from loadbay.errors import RowCountMismatchError
from loadbay.operators.lookup import HotKeys, Lookup
from loadbay.operators.records import LENIENT
from loadbay.sources.tables import ParquetTable
from loadbay.workspace import local_dataframe, scratch_tables

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "table_name string, erased_rows long, erased_ids long, kept_rows long, kept_ids long"


def erase_ids(ids_df: DataFrame, tables: Mapping[str, ParquetTable]) -> DataFrame:
    """Delete rows whose ``id`` is in ``ids_df`` and return erased and retained counts per table.

    Pass the tables from upstream to downstream so that none is repopulated from a table not yet
    erased. A raw line's id is its first field. Each table is replaced atomically, and only if it
    contains a requested id, so an interrupted run can be completed by rerunning it.

    Superseded files written by these table instances are deleted immediately. Those from earlier
    runs are logged in a warning: erasure is complete only once they, and any adopted data, are
    also deleted.
    """
    id_lookup = Lookup(
        _with_person_id(ids_df).select("person").dropna().distinct(), "person"
    )
    original_dfs = {
        name: _with_person_id(table.read()) for name, table in tables.items()
    }
    with scratch_tables(ids_df.sparkSession) as materialize:
        # Other ids are counted only to detect hot keys, which a broadcast join does not need.
        dfs_to_count = {
            name: id_lookup.keep_matching(df) if id_lookup.is_broadcast else df
            for name, df in original_dfs.items()
        }
        counts_df = materialize(_count_rows_per_person(dfs_to_count))
        erased_totals = _compute_table_totals(
            _filter_listed_ids(counts_df, id_lookup), tables
        )
        for i, (name, table) in enumerate(tables.items()):
            if erased_totals[name][0]:
                hot_keys = HotKeys(counts_df, "person", count=f"rows_{i}")
                table.replace(
                    id_lookup.drop_matching(original_dfs[name], hot_keys).drop("person")
                )
            table.clean_up(retention=timedelta(0))
            if stale_folders := table.superseded_folders():
                log.warning(
                    "erased rows may remain in the unused folders %s", stale_folders
                )

        updated_dfs = {
            name: _with_person_id(table.read()) for name, table in tables.items()
        }
        retained_counts_df = materialize(_count_rows_per_person(updated_dfs))
        if not _filter_listed_ids(retained_counts_df, id_lookup).isEmpty():
            raise RowCountMismatchError(
                "a listed id was written again during the erasure; run it again"
            )
        retained_totals = _compute_table_totals(retained_counts_df, tables)
    report_cols = [field.split()[0] for field in _REPORT_SCHEMA.split(", ")]
    report = [
        dict(
            zip(
                report_cols,
                (name, *erased_totals[name], *retained_totals[name]),
                strict=True,
            )
        )
        for name in tables
    ]
    return local_dataframe(ids_df.sparkSession, report, _REPORT_SCHEMA)


def _with_person_id(df: DataFrame) -> DataFrame:
    person_id = col("id").cast("long") if "id" in df.columns else _parse_id_from_line()
    return df.withColumn("person", person_id)


def _parse_id_from_line() -> Column:
    return LENIENT.value(substring_index("line_text", ",", 1), employees.SCHEMA["id"])


def _union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(lit(i).alias("table"), "person") for i, df in enumerate(dfs)
    )
    return reduce(DataFrame.union, tagged_dfs)


def _count_rows_per_person(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per id, including null, with one column per table: ``rows_0``, ``rows_1``, ..."""
    counts = (
        count_if(col("table") == i).alias(f"rows_{i}") for i in range(len(tables))
    )
    return _union_tables(tables.values()).groupBy("person").agg(*counts)


def _filter_listed_ids(counts_df: DataFrame, id_lookup: Lookup) -> DataFrame:
    return id_lookup.keep_matching(counts_df, HotKeys.of_unique(counts_df, "person"))


def _compute_table_totals(
    counts_df: DataFrame, table_names: Collection[str]
) -> dict[str, tuple[int, int]]:
    """Compute each table's row count and distinct id count in a single job."""

    def count_rows_and_ids(row_count: Column) -> Column:
        id_count = count_if((row_count > 0) & col("person").isNotNull())
        return struct(coalesce(F.sum(row_count), lit(0)), id_count)

    (totals,) = counts_df.agg(
        *(count_rows_and_ids(col(f"rows_{i}")) for i in range(len(table_names)))
    ).collect()
    return dict(zip(table_names, totals, strict=True))
