"""Validate rows against serving store constraints, since one invalid row fails a whole batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length
from pyspark.sql.types import IntegerType, StringType, StructType

from loadbay.errors import SetupError
from loadbay.functions.rows import first_true_condition

INT32_RANGE = (-(2**31), 2**31 - 1)


@dataclass(frozen=True)
class StoreSpec:
    """The target schema, key columns and maximum string length for syncing to a store."""

    schema: StructType
    key: tuple[str, ...]
    max_text_length: int | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def values(self) -> list[str]:
        """The non-key columns, which an upsert overwrites."""
        return [name for name in self.columns if name not in self.key]

    def violations(self) -> dict[str, Column]:
        """Map each rule name to its violation condition. A null result means no violation."""
        rules = {f"{name}_null": col(name).isNull() for name in self.key}
        for field in self.schema:
            if field.dataType == IntegerType():
                rules[f"{field.name}_range"] = ~col(field.name).between(*INT32_RANGE)
            elif field.dataType == StringType() and self.max_text_length is not None:
                rules[f"{field.name}_length"] = (
                    length(field.name) > self.max_text_length
                )
        return rules

    def refusal(self) -> Column:
        """Return the name of the first rule a row violates, or null if the row is valid."""
        return first_true_condition(self.violations())

    def accepted(self, df: DataFrame) -> DataFrame:
        return df.filter(self.refusal().isNull())

    def refused(self, df: DataFrame) -> DataFrame:
        """Return the rows the store would reject, with an added ``reason`` column."""
        return df.withColumn("reason", self.refusal()).filter(col("reason").isNotNull())


def get_common_key(specs: Sequence[StoreSpec]) -> tuple[str, ...]:
    """Return the key that stores must share to be deduplicated in a single aggregation."""
    keys = {spec.key for spec in specs}
    if len(keys) != 1:
        raise SetupError(
            f"expected stores with one and the same key, got {sorted(keys)}"
        )
    return keys.pop()
