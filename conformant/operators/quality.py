"""Data-quality rules.

A rule is evaluated as data: a DataFrame of offending rows, or a count. The
``RuleResult`` rows of a whole job are gathered into one small report and
``enforce`` turns error-severity failures into one exception that names every
failed rule, never only the first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conformant.functions.text import matches_exactly

ERROR = "error"
WARNING = "warning"

RULE_REPORT_SCHEMA = "rule string, scope string, severity string, violations long"


def format_violations(df: DataFrame, col: str | Column, pattern: str) -> DataFrame:
    """Rows whose text does not match ``pattern`` exactly (null fails)."""
    return df.where(~matches_exactly(col, pattern))


def date_order_violations(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose ``start`` is later than ``end``; rows with a null date pass."""
    return df.where(F.col(start) > F.col(end))


def unique_violations(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Key values occurring in more than one row (nulls are one value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


@dataclass(frozen=True)
class RuleCheck:
    """One rule over one scope.

    A row rule is broken by the rows of ``base`` where ``condition`` holds. With ``keys``, it is a uniqueness
    rule, broken by each key value that several rows of ``base`` share (nulls are one value). All rules over the same
    ``base`` are counted together in a single pass. ``fixed_count`` is for rules that need no rows.
    """

    rule: str
    scope: str
    severity: str
    fixed_count: int | None = None
    base: DataFrame | None = None
    condition: Column | None = None
    keys: tuple[str, ...] | tuple[Column, ...] = ()

    def rows(self) -> DataFrame | None:
        """The offending rows or repeated key values."""
        if self.base is None:
            return None
        return unique_violations(self.base, self.keys) if self.keys else self.base.where(self.condition)


def _table_report(base: DataFrame, checks: Sequence[RuleCheck]) -> DataFrame:
    """All rules over one table counted in one pass over it, one output row per rule.

    Where one key must be unique, rows are grouped by it as it is. Where several must be, each row lists its values of
    all such keys, and the values are counted together. The row's other broken rules go with the first value, so that they count once.
    """
    names = [f"c{i}" for i in range(len(checks))]
    row_rules = [(n, c) for n, c in zip(names, checks, strict=True) if not c.keys]
    values = [
        F.struct(F.lit(n).alias("rule"), F.array(*[(F.col(k) if isinstance(k, str) else k).cast("string") for k in c.keys]).alias("key"))
        for n, c in zip(names, checks, strict=True) if c.keys
    ]
    broken = [F.coalesce(c.condition, F.lit(False)).cast("long").alias(n) for n, c in row_rules]
    if len(values) == 1:
        (unique,) = [c for c in checks if c.keys]
        keys = [(F.col(k) if isinstance(k, str) else k).alias(f"key{i}") for i, k in enumerate(unique.keys)]
        table = base.select(*keys, *broken).groupBy(*[f"key{i}" for i in range(len(keys))]).agg(F.count(F.lit(1)).alias("n_rows"), *[F.sum(n).alias(n) for n, _ in row_rules])
    elif values:
        listed = base.select(F.posexplode(F.array(*values)).alias("place", "value"), *broken)
        table = listed.groupBy("value").agg(
            F.count(F.lit(1)).alias("n_rows"), *[F.sum(F.when(F.col("place") == 0, F.col(n))).alias(n) for n, _ in row_rules]
        )
    else:
        table = base.select(*broken)
    counts = table.agg(*[
        (F.count_if((F.col("value.rule") == n if len(values) > 1 else F.lit(True)) & (F.col("n_rows") > 1)) if c.keys else F.coalesce(F.sum(n), F.lit(0))).alias(n)
        for n, c in zip(names, checks, strict=True)
    ])
    rows = F.array(*[
        F.struct(F.lit(c.rule).alias("rule"), F.lit(c.scope).alias("scope"),
                 F.lit(c.severity).alias("severity"), F.col(n).cast("long").alias("violations"))
        for n, c in zip(names, checks, strict=True)
    ])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def rule_report(spark, checks: Sequence[RuleCheck]) -> DataFrame:
    """All rule counts as one frame (rule, scope, severity, violations)."""
    fixed = [(c.rule, c.scope, c.severity, int(c.fixed_count)) for c in checks if c.fixed_count is not None]
    by_base: dict[int, list[RuleCheck]] = {}
    for c in checks:
        if c.base is not None:
            by_base.setdefault(id(c.base), []).append(c)
    frames = [_table_report(group[0].base, group) for group in by_base.values()]
    if fixed:
        frames.append(spark.createDataFrame(fixed, RULE_REPORT_SCHEMA))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class RuleViolationError(ValueError):
    """Raised when error-severity rules fail; lists every failed rule."""

    def __init__(self, failures: list[tuple[str, str, int, list]]):
        self.failures = failures
        lines = [f"{rule} [{scope}]: {count} violation(s); sample: {sample}" for rule, scope, count, sample in failures]
        super().__init__("data-quality rules failed:\n" + "\n".join(lines))


def failed_errors(report_rows, checks: Sequence[RuleCheck], sample_size: int = 3):
    """(rule, scope, count, sample rows) of every failed error rule."""
    by_key = {(c.rule, c.scope): c for c in checks}
    failures = []
    for r in report_rows:
        if r["severity"] == ERROR and r["violations"] > 0:
            check = by_key.get((r["rule"], r["scope"]))
            sample = []
            rows = check.rows() if check is not None else None
            if rows is not None and sample_size > 0:
                sample = [row.asDict() for row in rows.limit(sample_size).collect()]
            failures.append((r["rule"], r["scope"], r["violations"], sample))
    return failures
