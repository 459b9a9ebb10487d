"""Data quality check types. Each can list its findings, and multiple checks can be counted in a single scan."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from refinery.functions.text import normalize_key
from refinery.operators.filters import filter_without_pushdown

VIOLATION, PROFILE = "violation", "profile"


class Check(ABC):
    """Base class for checks over the rows matching `condition`, grouped by `group_keys`.

    Set `costly` to prevent predicate pushdown when the condition references columns that are expensive to compute.
    """

    kind = VIOLATION

    def __init__(
        self, condition: Column, group_keys: Sequence[Column] = (), costly: bool = False
    ):
        self.concerns = condition
        self.identity = group_keys
        self.costly = costly

    def concerned(self, df: DataFrame) -> DataFrame:
        return (
            filter_without_pushdown(df, self.concerns)
            if self.costly
            else df.filter(self.concerns)
        )

    @abstractmethod
    def findings(self, df: DataFrame) -> DataFrame:
        """Return the findings for manual review."""

    def findings_in_group(
        self, group_keys: Sequence[Column], group_size: Column
    ) -> Column:
        """Return the number of `findings` rows produced by a group of `group_size` rows."""
        return lit(1)


class InvalidRowsCheck(Check):
    """Report every row that matches a condition, including duplicates."""

    def __init__(
        self,
        condition: Column,
        show: Sequence[Column | str] = ("*",),
        costly: bool = False,
    ):
        super().__init__(condition, costly=costly)
        self.show = show

    def findings(self, df: DataFrame) -> DataFrame:
        return self.concerned(df).select(*self.show)

    def findings_in_group(
        self, group_keys: Sequence[Column], group_size: Column
    ) -> Column:
        return group_size


class InvalidValuesCheck(Check):
    """Report the distinct values of `columns` in the rows that match a condition."""

    def __init__(
        self,
        condition: Column,
        columns: Sequence[str],
        ordered: bool = False,
        costly: bool = False,
    ):
        super().__init__(condition, [col(name) for name in columns], costly)
        self.ordered = ordered

    def findings(self, df: DataFrame) -> DataFrame:
        values = self.concerned(df).select(*self.identity).distinct()
        return values.orderBy(*self.identity) if self.ordered else values


class UniqueKeyCheck(Check):
    """Report null or duplicate values of a key column, with their row count `n`."""

    def __init__(self, column: str):
        super().__init__(lit(True), [col(column)])

    def findings(self, df: DataFrame) -> DataFrame:
        key_counts = df.groupBy(*self.identity).agg(count("*").alias("n"))
        return key_counts.filter(self.findings_in_group(self.identity, col("n")) == 1)

    def findings_in_group(
        self, group_keys: Sequence[Column], group_size: Column
    ) -> Column:
        return (group_keys[0].isNull() | (group_size > 1)).cast("int")


class DomainCheck(Check):
    """Profile a column's distinct values, reporting the variant that sorts first for each normalized key."""

    kind = PROFILE

    def __init__(self, column: str, ordered: bool = False):
        super().__init__(lit(True), [normalize_key(column)])
        self.column = column
        self.ordered = ordered

    def findings(self, df: DataFrame) -> DataFrame:
        variants = df.select(self.column).distinct()
        labels = variants.groupBy(self.identity[0].alias("_folded")).agg(
            F.min(self.column).alias(self.column)
        )
        return (labels.orderBy("_folded") if self.ordered else labels).select(
            self.column
        )


def count_findings(df: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Return `check_name` and the finding count `n_rows` for every check in a single scan, even if `df` is empty."""
    check_index = col("_check")
    matches = array(
        *(when(check.concerns, i) for i, check in enumerate(checks.values()))
    )
    group_by, totals = [check_index], []
    for i, (name, check) in enumerate(checks.items()):
        is_current_check = check_index == i
        group_keys = {
            f"_identity_{i}_{j}": value for j, value in enumerate(check.identity)
        }
        group_by += [
            when(is_current_check, value).alias(alias)
            for alias, value in group_keys.items()
        ]
        n_findings = check.findings_in_group(
            [col(alias) for alias in group_keys], col("count")
        )
        totals.append(
            coalesce(F.sum(when(is_current_check, n_findings)), lit(0)).alias(name)
        )
    groups = (
        df.withColumn("_check", explode(matches))
        .filter(check_index.isNotNull())
        .groupBy(group_by)
        .count()
    )
    return groups.agg(*totals).unpivot([], list(checks), "check_name", "n_rows")
