"""Checks on a warehouse table after loading, and before anything is sent to a store."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    nullif,
    sort_array,
    stack,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType

from loadbay import employees
from loadbay.functions.dates import utc_day
from loadbay.functions.rows import all_that_hold, exact_sum
from loadbay.operators.clipping import sigma_clip
from loadbay.operators.components import connected_components
from loadbay.operators.limits import StoreSpec
from loadbay.operators.lookup import Lookup
from loadbay.operators.upsert import greatest_row


def preview(rows: DataFrame, size: int = 20) -> DataFrame:
    """The first rows in the order of all columns, nulls last. Each task sends only its own."""
    return rows.orderBy(*map(asc_nulls_last, rows.columns)).limit(size)


def table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each table's rows, distinct ids and exact salary sum."""
    totals = [
        rows.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("id").alias("id_count"),
            exact_sum(col("salary")).alias("salary_sum"),
        )
        for name, rows in tables.items()
    ]
    return reduce(DataFrame.union, totals)


def copy_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """The distinct rows that two tables hold a different number of times, with both counts."""
    in_source = col("in_source")
    return (
        source.withColumn("in_source", lit(True))
        .unionByName(copy.withColumn("in_source", lit(False)))
        .groupBy(*source.columns)
        .agg(
            count_if(in_source).alias("source_count"),
            count_if(~in_source).alias("copy_count"),
        )
        .filter(col("source_count") != col("copy_count"))
    )


def column_profiles(rows: DataFrame) -> DataFrame:
    """Nulls, blanks, exact distinct values and extremes of each integer or text column.

    The extremes of a text column are lengths. All columns are profiled in one scan.
    """
    size = coalesce("number", length("text"))

    def rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    # A weightless null per column gives an empty table its profile too.
    one_null_row = rows.sparkSession.range(1).select().to(rows.schema.toNullable())
    return (
        _as_cells(rows)
        .groupBy("column_name", "number", "text")
        .count()
        .union(_as_cells(one_null_row).withColumn("count", lit(0)))
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            rows_where(size.isNull()).alias("null_count"),
            rows_where(trim("text") == "").alias("blank_count"),
            count(size).alias("distinct_count"),
            F.min(size).alias("lowest"),
            F.max(size).alias("highest"),
        )
    )


def _as_cells(rows: DataFrame) -> DataFrame:
    cells = []
    for field in rows.schema:
        value, none = col(field.name), lit(None)
        number, text = (
            (none, value) if field.dataType == StringType() else (value, none)
        )
        cells += [lit(field.name), number.cast("long"), text.cast("string")]
    stacked = stack(lit(len(rows.columns)), *cells)
    return rows.select(stacked.alias("column_name", "number", "text"))


def unusual_load_days(
    rows: DataFrame,
    baseline_days: int = 7,
    volume_factor: int = 2,
    null_factor: int = 3,
) -> DataFrame:
    """Flag the days whose volume or share of null salaries is far from that of the days before.

    The baseline is the nearest earlier days that have rows; a day without a full one is not
    flagged. The window runs over one row per day, so the calendar bounds it.
    """
    days = rows.groupBy(utc_day(col("loaded_at")).alias("load_day")).agg(
        count("*").alias("row_count"),
        count_if(col("salary").isNull()).alias("null_salaries"),
    )
    baseline = Window.orderBy("load_day").rowsBetween(-baseline_days, -1)
    volumes = sort_array(collect_list("row_count").over(baseline))
    is_judged = F.size(volumes) == baseline_days
    usual = get(volumes, baseline_days // 2)
    volume = col("row_count")
    odd_volume = (volume > usual * volume_factor) | (volume * volume_factor < usual)

    def baseline_total(name: str) -> Column:
        return F.sum(name).over(baseline).cast("decimal(18,0)")

    odd_nulls = col("null_salaries") * baseline_total(
        "row_count"
    ) > volume * null_factor * baseline_total("null_salaries")
    return days.select(
        "*",
        when(is_judged, usual).alias("usual_rows"),
        (is_judged & odd_volume).alias("odd_volume"),
        (is_judged & odd_nulls).alias("odd_nulls"),
    )


def limit_violations(
    rows: DataFrame, spec: StoreSpec = employees.RELATIONAL_STORE
) -> DataFrame:
    """Count per load the rows that break each rule of a store, or repeat a key within the load."""
    rules = spec.violations()
    per_key = rows.groupBy("load_id", *spec.key).agg(
        count("*").alias("copies"),
        *(count_if(rule).alias(name) for name, rule in rules.items()),
    )
    repeat_rule = "_".join([*spec.key, "repeated"])
    is_repeat = (col("copies") > 1) & (
        sum(col(f"{name}_null") for name in spec.key) == 0
    )
    per_load = per_key.groupBy("load_id").agg(
        F.sum("copies").alias("load_rows"),
        F.sum(when(is_repeat, col("copies"))).alias(repeat_rule),
        *(F.sum(name).alias(name) for name in rules),
    )
    names = [repeat_rule, *rules]
    counts = explode(map_from_arrays(lit(names), array(*names)))
    broken = per_load.select(
        "load_id", counts.alias("rule_name", "bad_rows"), "load_rows"
    )
    return broken.filter(col("bad_rows") > 0)


def conflicting_keys(
    rows: DataFrame, spec: StoreSpec = employees.KEYED_STORE
) -> DataFrame:
    """Find the keys that one load carries with different values, and name the columns."""
    group = ("load_id", *spec.key)
    variants = rows.dropna(subset=list(spec.key)).groupBy(*group, *spec.values).count()

    def varies(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return (F.min(name) != F.max(name)) | is_partly_null

    return (
        variants.groupBy(*group)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("variant_count"),
            all_that_hold({name: varies(name) for name in spec.values}).alias(
                "differing_columns"
            ),
        )
        .filter(col("variant_count") > 1)
    )


def stale_overwrites(
    rows: DataFrame, values: Sequence[str] = employees.VALUES
) -> DataFrame:
    """Find the ids whose last loaded row was exported before another row with other values."""
    timed = rows.dropna(subset=["id", "exported_at"]).withColumn(
        "state", struct(*values)
    )
    winner = greatest_row([*employees.LOAD_ORDER, "state", "exported_at"])
    # Only an id whose winner is not its freshest export can be stale, which keeps the lookup small.
    suspects = (
        timed.groupBy("id")
        .agg(winner.alias("served"), F.max("exported_at").alias("freshest"))
        .filter(col("served.exported_at") < col("freshest"))
    )
    is_fresher = col("exported_at") > col("served.exported_at")
    return (
        Lookup(suspects.drop("freshest"), "id")
        .attach(timed.select("id", "state", "exported_at"), "inner")
        .filter(is_fresher & (col("state") != col("served.state")))
        .groupBy(
            "id",
            "served.load_id",
            col("served.exported_at").alias("served_exported_at"),
        )
        .agg(
            F.max("exported_at").alias("freshest_exported_at"),
            count("*").alias("fresher_rows"),
        )
    )


def duplicate_people(rows: DataFrame) -> DataFrame:
    """Group the ids that share a name, age and city, directly or through a chain of other ids.

    Names and cities compare in lower case, without outer spaces. Each id is linked only to the
    lowest id with the same traits, so common traits cost one link per id rather than all pairs.
    """
    traits = ("name", "age", "city")
    cleaned = {name: nullif(lower(trim(name)), lit("")) for name in ("name", "city")}
    sightings = rows.select("id", *traits).withColumns(cleaned).dropna()
    shared = (
        sightings.groupBy(*traits)
        .agg(F.min("id").alias("b"), F.max("id").alias("highest"))
        .filter(col("b") < col("highest"))
    )
    links = Lookup(shared.drop("highest"), *traits).attach(sightings, "inner")
    groups = connected_components(links.select(col("id").alias("a"), "b"))
    return (
        rows.select("id")
        .dropna()
        .distinct()
        .join(groups, col("id") == col("node"), "left")
        .select(
            "id",
            coalesce("component", "id").alias("person_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def plausible_salary_ranges(rows: DataFrame, deviations: int = 3) -> DataFrame:
    """Each department's salary range once extreme values have been clipped away repeatedly."""
    return sigma_clip(rows, "department", "salary", deviations).withColumnsRenamed(
        {
            "kept": "kept_rows",
            "removed": "removed_rows",
            "low": "low_salary",
            "high": "high_salary",
            "mean": "mean_salary",
            "passes": "round_count",
        }
    )
