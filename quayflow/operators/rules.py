"""Row-level data quality rules: filter valid rows, quarantine invalid ones and report failures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.operators.joins import flag_in_lookup, filter_in_lookup
from quayflow.operators.reports import build_named_report


class Rule(Protocol):
    """A row-level check. ``name`` labels it in reports; ``fault`` is its failure reason code."""

    name: str
    fault: str

    def enforce(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the rule."""

    def judge(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """Return all rows with any helper columns, and a predicate that is true for violations."""


@dataclass(frozen=True)
class ConditionRule:
    """Requires the SQL ``condition`` to be true. Null counts as a failure."""

    name: str
    fault: str
    condition: str

    def enforce(self, df: DataFrame) -> DataFrame:
        return df.where(self.condition)

    def judge(self, df: DataFrame) -> tuple[DataFrame, Column]:
        return df, F.expr(f"({self.condition}) IS NOT TRUE")


@dataclass(frozen=True)
class LookupRule:
    """Requires ``column`` to match a value in the single-column DataFrame ``values``."""

    name: str
    fault: str
    column: str
    values: DataFrame

    def enforce(self, df: DataFrame) -> DataFrame:
        return filter_in_lookup(df, self.column, self.values)

    def judge(self, df: DataFrame) -> tuple[DataFrame, Column]:
        flag_column = f"_{self.name}"
        return flag_in_lookup(df, self.column, self.values, flag_column), F.isnull(
            flag_column
        )


def filter_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return reduce(lambda valid_df, rule: rule.enforce(valid_df), rules, df)


def flag_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a violation flag per rule, named after its ``fault``, and ``rejected`` if any is set."""
    evaluated, violations = df, {}
    for rule in rules:
        evaluated, violations[rule.fault] = rule.judge(evaluated)
    return evaluated.select(
        *df.columns,
        *[is_violated.alias(reason) for reason, is_violated in violations.items()],
        reduce(or_, violations.values()).alias("rejected"),
    )


def quarantine(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows :func:`filter_valid` drops, with all their violations in ``reasons``."""
    reasons = F.concat_ws(
        ",", *[F.when(F.col(rule.fault), rule.fault) for rule in rules]
    )
    rejected = flag_violations(df, rules).where("rejected")
    return rejected.select(*df.columns, reasons.alias("reasons"))


def build_rule_report(
    df: DataFrame, rules: Sequence[Rule], **table_checks: Column
) -> DataFrame:
    """Count the checked and failed rows for each rule in one pass.

    The ``row_valid`` row covers all rules combined. Each keyword argument adds a row for a
    table-level check, given as an aggregate that counts its failures.
    """
    failures = {
        **{rule.name: F.count_if(rule.fault) for rule in rules},
        "row_valid": F.count_if("rejected"),
        **table_checks,
    }
    checked = F.count("*")
    report = build_named_report(
        flag_violations(df, rules),
        "rule",
        {
            name: {"checked": checked, "failed": failed}
            for name, failed in failures.items()
        },
    )
    return report.withColumn("failure_rate", F.try_divide("failed", "checked"))
