"""Snapshot each department's headcount, payroll and staff movements as of every load day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from loadbay import employees
from loadbay.operators.upsert import latest_per_key
from loadbay.plans.copies import load_day
from loadbay.sources.tables import Table

_MOVEMENT_COLUMNS = ("joined", "moved_in", "moved_out")


def snapshot_by_day(warehouse: DataFrame, report: Table) -> DataFrame:
    """Overwrite ``report`` with a row per load day and department staffed then or the day before.

    Employees are not exploded across days. Each new version of an id becomes a delta for its
    previous and current department, and running sums give the totals. All windows range over
    days, so their size is bounded by the calendar regardless of skew in id or department.
    """
    rows = warehouse.dropna(subset=["id"]).withColumn("load_day", load_day())
    versions = latest_per_key(
        rows, ["id", "load_day"], employees.LOAD_ORDER, employees.VALUES
    )
    load_days = [day for (day,) in rows.select("load_day").distinct().collect()]
    days_array = lit(load_days).cast("array<date>")

    department_window = Window.partitionBy("department").orderBy("changed_on")
    running_totals = _compute_daily_deltas(versions).withColumns(
        {
            "headcount": F.sum(expr("joined + moved_in - moved_out")).over(
                department_window
            ),
            "salary_sum": F.sum("pay").over(department_window).cast("decimal(38,0)"),
            "next_change": lead("changed_on").over(department_window),
        }
    )

    def is_effective_on(day: Column) -> Column:
        is_active = coalesce(day < col("next_change"), lit(True)) & (
            col("headcount") > 0
        )
        return (day == col("changed_on")) | (day > col("changed_on")) & is_active

    is_change_day = col("load_day") == col("changed_on")
    movements = (
        when(is_change_day, col(name)).otherwise(0).alias(name)
        for name in _MOVEMENT_COLUMNS
    )
    daily = running_totals.withColumn(
        "load_day", explode(F.filter(days_array, is_effective_on))
    )
    report.replace(
        daily.select("load_day", "department", "headcount", "salary_sum", *movements)
    )
    return report.read()


def _compute_daily_deltas(versions: DataFrame) -> DataFrame:
    """Aggregate staff movements and the ``pay`` delta by department and ``changed_on`` date."""
    current = struct(
        "department", coalesce("salary", lit(0)).cast("decimal(28,0)").alias("pay")
    )
    id_window = Window.partitionBy("id").orderBy("load_day")
    changes = versions.select(
        "load_day", current.alias("now"), lag(current).over(id_window).alias("before")
    )
    is_new = col("before").isNull()
    false_col = lit(False)
    has_moved = ~is_new & ~col("now.department").eqNullSafe(col("before.department"))

    def build_delta(state: str, sign: int, *flags: Column) -> Column:
        pay_delta = (sign * col(f"{state}.pay")).alias("pay")
        movements = (
            flag.alias(name)
            for flag, name in zip(flags, _MOVEMENT_COLUMNS, strict=True)
        )
        return struct(f"{state}.department", pay_delta, *movements)

    deltas = array(
        build_delta("now", 1, is_new, has_moved, false_col),
        when(~is_new, build_delta("before", -1, false_col, false_col, has_moved)),
    )
    return (
        changes.select(
            col("load_day").alias("changed_on"), inline(array_compact(deltas))
        )
        .groupBy("department", "changed_on")
        .agg(
            F.sum("pay").alias("pay"),
            *(count_if(name).alias(name) for name in _MOVEMENT_COLUMNS),
        )
    )
