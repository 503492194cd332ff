"""Reconcile serving stores against each other, the warehouse and the source files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    equal_null,
    expr,
    grouping,
    lit,
    md5,
    struct,
    when,
)

from loadbay import employees
from loadbay.functions.rows import all_true_conditions, content_digest, exact_sum
from loadbay.operators.lookup import Lookup
from loadbay.operators.records import LINE_KEY, read_records
from loadbay.operators.upsert import greatest_row
from loadbay.sources.schemas import align_to_schema


def _normalize_store_rows(df: DataFrame, struct_col: str) -> DataFrame:
    """Align rows to the warehouse schema and return the id and a struct of the value columns."""
    return align_to_schema(df, employees.SCHEMA).select(
        "id", struct(*employees.VALUES).alias(struct_col)
    )


def find_store_mismatches(keyed_df: DataFrame, relational_df: DataFrame) -> DataFrame:
    """List ids that are missing from one store or whose values differ, with the affected columns."""
    keyed_values = col("keyed")
    relational_values = col("relational")
    mismatch_conditions = {
        name: ~keyed_values[name].eqNullSafe(relational_values[name])
        for name in employees.VALUES
    }
    status = when(relational_values.isNull(), "only_keyed").when(
        keyed_values.isNull(), "only_relational"
    )
    return (
        _normalize_store_rows(keyed_df, "keyed")
        .join(_normalize_store_rows(relational_df, "relational"), "id", "full")
        .filter(~keyed_values.eqNullSafe(relational_values))
        .select(
            "id",
            status.otherwise("different").alias("status"),
            when(status.isNull(), all_true_conditions(mismatch_conditions)).alias(
                "differing_columns"
            ),
        )
    )


def compute_range_checksums(
    keyed_df: DataFrame, relational_df: DataFrame, range_width: int = 1000
) -> DataFrame:
    """Count and checksum both stores by id range, so only mismatched ranges need to be fetched."""
    # DIV truncates towards zero, so subtract one for negative ids with a remainder.
    range_no = expr(f"id DIV {range_width:d}") - (col("id") % range_width < 0).cast(
        "long"
    )

    def summarize_ranges(store_df: DataFrame, name: str) -> DataFrame:
        ranges = align_to_schema(store_df, employees.SCHEMA).groupBy(
            range_no.alias("range_no")
        )
        checksum = md5(content_digest(employees.COLUMNS))
        return ranges.agg(
            count("*").alias(f"{name}_rows"), checksum.alias(f"{name}_checksum")
        )

    count_cols = ["keyed_rows", "relational_rows"]
    checksum_cols = ["keyed_checksum", "relational_checksum"]
    return (
        summarize_ranges(keyed_df, "keyed")
        .join(summarize_ranges(relational_df, "relational"), "range_no", "full")
        .fillna(0, count_cols)
        .select(
            "range_no",
            *count_cols,
            *checksum_cols,
            equal_null(*checksum_cols).alias("in_step"),
        )
    )


def classify_store_lag(store_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Classify each stored id as ``current``, ``behind``, ``diverged`` or ``unknown``.

    An id is behind if it matches only older warehouse rows, diverged if it matches none, and
    unknown if it is not in the warehouse. ``missed_loads`` counts the loads containing the id
    since its last match.
    """
    history_df = warehouse_df.select(
        "id", *employees.LOAD_ORDER, struct(*employees.VALUES).alias("state")
    )
    store_state_df = _normalize_store_rows(store_df, "state").withColumn(
        "matches", lit(True)
    )
    # Join on both id and values to avoid skew: a hot key's versions are spread across tasks.
    versions_df = (
        history_df.groupBy("id", "state")
        .agg(greatest_row(employees.LOAD_ORDER).alias("latest"))
        .join(store_state_df, ["id", "state"], "full")
    )
    last_match_at = F.max(when(col("matches"), col("latest.loaded_at")))
    latest_version = greatest_row(["latest", "state", "matches"])
    status = (
        when(latest_version["latest"].isNull(), "unknown")
        .when(latest_version["matches"], "current")
        .when(last_match_at.isNotNull(), "behind")
        .otherwise("diverged")
    )
    status_lookup = Lookup(
        versions_df.groupBy("id")
        .agg(
            status.alias("status"),
            last_match_at.alias("last_match_at"),
            bool_or("matches").alias("is_stored"),
        )
        .filter("is_stored")
        .drop("is_stored"),
        "id",
    )
    missed_loads_df = (
        status_lookup.attach(history_df.drop("state"), "inner")
        .filter(col("loaded_at") > col("last_match_at"))
        .groupBy("id")
        .agg(count_distinct("load_id").alias("missed_loads"))
    )
    missed_loads = when(
        col("last_match_at").isNotNull(), coalesce("missed_loads", lit(0))
    )
    return status_lookup.rows.join(missed_loads_df, "id", "left").withColumn(
        "missed_loads", missed_loads
    )


def supporting_lines(
    store_df: DataFrame, lines: DataFrame, listing: DataFrame
) -> DataFrame:
    """Count the source lines that exactly match each stored row, and identify the latest one."""
    source_line_stats = (
        read_records(lines, employees.LAYOUT, keep=LINE_KEY)
        .groupBy("id", struct(*employees.VALUES).alias("state"))
        .agg(count("*").alias("lines"), greatest_row(LINE_KEY).alias("latest"))
    )
    lineage_df = (
        _normalize_store_rows(store_df, "state")
        .join(source_line_stats, ["id", "state"], "left")
        .select("id", coalesce("lines", lit(0)).alias("supporting_lines"), "latest.*")
    )
    return Lookup(listing.select("file_id", "file_path"), "file_id").attach(lineage_df)


def compute_control_totals(origins: Mapping[str, DataFrame]) -> DataFrame:
    """Compute headcount and payroll per origin by department and city, by department and overall.

    Each origin has one row per id. Rows are pre-aggregated by city because the rollup triples them.
    """
    employees_df = reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias("origin"), "department", "city", "salary")
            for name, df in origins.items()
        ),
    )
    group_cols = [col("origin"), col("department"), col("city")]
    city_totals = employees_df.groupBy(*group_cols).agg(
        count("*").alias("headcount"),
        count("salary").alias("salary_count"),
        exact_sum(col("salary")).alias("salary_sum"),
    )
    grain = (
        when(grouping("department") == 1, "total")
        .when(grouping("city") == 1, "department")
        .otherwise("city")
    )
    metric_cols = ("headcount", "salary_count", "salary_sum")
    return (
        city_totals.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in metric_cols))
        .select("origin", "grain", "department", "city", *metric_cols)
    )
