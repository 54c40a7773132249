"""Data quality rules and check suites. All rules in a suite are evaluated in a single scan."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)


@dataclass(frozen=True)
class RowRule:
    """A row-level validation rule.

    ``broken_if`` is a SQL predicate matching invalid rows; a null result counts as valid.
    ``counter`` names the column that holds the violation count.
    """

    name: str
    counter: str
    broken_if: str


def not_null(name: str, counter: str, column: str) -> RowRule:
    """Require the column to be non-null. Empty strings are valid."""
    return RowRule(name, counter, f"isnull({column})")


def not_empty(name: str, counter: str, column: str) -> RowRule:
    """Require the column to be non-null and non-empty."""
    return RowRule(name, counter, f"coalesce({column}, '') = ''")


def positive(name: str, counter: str, *columns: str) -> RowRule:
    """Require each column to be greater than zero. Nulls are valid."""
    return RowRule(name, counter, " OR ".join(f"{column} <= 0" for column in columns))


def in_range(name: str, counter: str, column: str, low: float, high: float) -> RowRule:
    """Require the column to be between ``low`` and ``high``, inclusive. Nulls are valid."""
    return RowRule(name, counter, f"{column} NOT BETWEEN {low} AND {high}")


def status(passed: Column) -> Column:
    """Convert a boolean check result to ``PASS`` or ``FAIL``."""
    return when(passed, "PASS").otherwise("FAIL")


@dataclass(frozen=True)
class CheckSuite:
    """A minimum row count, row-level rules and the maximum violation rate allowed per rule."""

    min_rows: int
    rules: tuple[RowRule, ...]
    tolerance: float = 0.0

    @property
    def counters(self) -> list[str]:
        """The names of the violation count columns."""
        return [rule.counter for rule in self.rules]

    def counts(self) -> list[Column]:
        """Return the ``row_count`` and violation count aggregates, for ``agg`` or ``observe``."""
        violation_counts = (
            count_if(expr(rule.broken_if)).alias(rule.counter) for rule in self.rules
        )
        return [count("*").alias("row_count"), *violation_counts]

    def rules_kept(self) -> Column:
        """Return whether every rule is within tolerance, based on :meth:`counts`."""
        return reduce(operator.and_, map(self._kept, self.rules), lit(True))

    def passed(self) -> Column:
        """Return whether the row count check and all rules pass, based on :meth:`counts`."""
        return (col("row_count") >= self.min_rows) & self.rules_kept()

    def results(self, df: DataFrame) -> DataFrame:
        """Return one row per check in ``position`` order, each with the overall suite status."""
        row_count = col("row_count")
        checks = [
            (f"row_count_min_{self.min_rows}", row_count, row_count >= self.min_rows)
        ]
        for rule in self.rules:
            checks.append((rule.name, col(rule.counter), self._kept(rule)))
        check_results = [
            struct(
                lit(position).alias("position"),
                lit(name).alias("check_name"),
                observed.alias("observed"),
                passed.alias("passed"),
            )
            for position, (name, observed, passed) in enumerate(checks)
        ]
        return df.agg(*self.counts()).select(
            inline(array(*check_results)),
            status(self.passed()).alias("status"),
            self.passed().cast("double").alias("metric_value"),
        )

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each row once per violated rule, with ``check_name`` as the first column."""
        violated_rules = array(
            *(when(expr(rule.broken_if), rule.name) for rule in self.rules)
        )
        check_name = explode(array_compact(violated_rules)).alias("check_name")
        return df.where(self._any_broken()).select(check_name, "*")

    def clean_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with no rule violations."""
        return df.where(~self._any_broken().eqNullSafe(True))

    def _kept(self, rule: RowRule) -> Column:
        return col(rule.counter) <= self.tolerance * col("row_count")

    def _any_broken(self) -> Column:
        return reduce(
            operator.or_, (expr(rule.broken_if) for rule in self.rules), lit(False)
        )


# Checks that bronze must pass before downstream layers are built.
BRONZE_CHECKS = CheckSuite(
    min_rows=100,
    rules=(
        not_null("no_null_pid", "null_pids", "pid"),
        positive(
            "positive_prices", "bad_prices", "selling_price_num", "actual_price_num"
        ),
        in_range("rating_range_0_5", "bad_ratings", "average_rating_num", 0, 5),
    ),
)

# Reporting requirements for silver. Crawled data is noisy, so up to 5% of rows may fail each rule.
SILVER_CHECKS = CheckSuite(
    min_rows=1,
    rules=(
        not_empty("has_brand", "unbranded", "brand_norm"),
        not_empty("has_category", "unfiled", "category_norm"),
        not_null("has_price", "unpriced", "selling_price_num"),
        RowRule("not_above_list_price", "marked_up", "discount_ratio < 0"),
        not_null("has_crawl_time", "undated", "crawled_ts"),
    ),
    tolerance=0.05,
)
