"""Checks for the primary key, foreign key and column constraints that Parquet does not enforce."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.joins import prefilter_by_keys

_MAX_EXAMPLES_SHOWN = 10


class ConstraintViolation(ValueError):
    """Raised when rows violate a declared constraint."""


@dataclass(frozen=True)
class Constraint:
    """A constraint on a single column.

    A row violates it if ``broken`` is true, or if ``unique`` is set and the row has a duplicate
    non-null value.
    """

    column: str
    rule: str
    broken: Column
    unique: bool = False


def primary_key(column: str) -> Constraint:
    """Require the column to be non-null and unique."""
    return Constraint(column, "primary_key", F.isnull(column), unique=True)


def unique(column: str) -> Constraint:
    """Require the column's non-null values to be unique."""
    return Constraint(column, "unique", F.lit(False), unique=True)


def not_null(column: str) -> Constraint:
    """Require the column to be non-null. Empty strings are allowed."""
    return Constraint(column, "not_null", F.isnull(column))


def max_length(column: str, limit: int) -> Constraint:
    """Require strings to have at most ``limit`` code points. Nulls are allowed."""
    return Constraint(column, "max_length", F.length(column) > limit)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def audit_constraints(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Sequence[Constraint]]
) -> DataFrame:
    """Return one row per table, column and rule, with its ``violations`` and ``rows_checked``.

    A table's row-level rules share one scan; each uniqueness rule shuffles only its own column.
    """
    result_dfs = []
    for name, rules in constraints.items():
        row_checks = [
            _build_audit_result(name, rule, F.count_if(rule.broken), F.count("*"))
            for rule in rules
        ]
        result_dfs.append(tables[name].agg(F.array(*row_checks).alias("found")))
        for rule in rules:
            if rule.unique:
                value_counts = (
                    tables[name]
                    .select(rule.column)
                    .dropna()
                    .groupBy(rule.column)
                    .count()
                )
                unique_check = F.array(
                    _build_audit_result(name, rule, F.col("count"), F.lit(0))
                ).alias("found")
                result_dfs.append(value_counts.where("count > 1").select(unique_check))
    return (
        union_all(result_dfs)
        .select(F.inline("found"))
        .groupBy("table_name", "column_name", "rule")
        .agg(*(F.sum(name).alias(name) for name in ("violations", "rows_checked")))
    )


def _build_audit_result(
    table: str, constraint: Constraint, violations: Column, rows_checked: Column
) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(constraint.column).alias("column_name"),
        F.lit(constraint.rule).alias("rule"),
        violations.alias("violations"),
        rows_checked.alias("rows_checked"),
    )


def audit_references(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Check each foreign key of ``facts`` against its dimension's ``id``; return one row per key.

    Foreign keys and dimension ids are counted in one aggregation rather than joined. This avoids
    skew, because a hot key is pre-aggregated to a single row before the shuffle.
    """

    def with_counts(rows: DataFrame, fact_count: int, member_count: int) -> DataFrame:
        return rows.withColumns(
            {"facts": F.lit(fact_count), "members": F.lit(member_count)}
        )

    foreign_keys = facts.unpivot([], list(dimensions), "column_name", "id")
    dimension_ids = union_all(
        dimension.select(F.lit(name).alias("column_name"), "id")
        for name, dimension in dimensions.items()
    )
    placeholders = facts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(dimensions))).alias("column_name"), F.lit(None).alias("id")
    )
    counts_by_id = (
        union_all(
            [
                with_counts(foreign_keys, 1, 0),
                with_counts(dimension_ids, 0, 1),
                with_counts(placeholders, 0, 0),
            ]
        )
        .groupBy("column_name", "id")
        .agg(F.sum("facts").alias("facts"), F.sum("members").alias("members"))
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    has_id = F.isnotnull("id")
    in_dimension = F.col("members") > 0
    return counts_by_id.groupBy("column_name").agg(
        sum_if("facts", ~has_id).alias("null_facts"),
        sum_if("facts", has_id & in_dimension).alias("matched_facts"),
        sum_if("facts", has_id & ~in_dimension).alias("orphan_facts"),
        F.count_if(has_id & ~in_dimension).alias("orphan_ids"),
        sum_if("members", F.col("facts") == 0).alias("unused_members"),
    )


def require_constraints(
    rows: DataFrame, table: str, constraints: Sequence[Constraint]
) -> None:
    """Raise :class:`ConstraintViolation` unless ``rows`` satisfy all ``constraints``."""
    require_all_constraints({table: rows}, {table: constraints})


def require_all_constraints(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Sequence[Constraint]]
) -> None:
    """Like :func:`require_constraints` for several tables; uniqueness checks share one shuffle."""

    def build_check(table: str, rule: Constraint) -> Column:
        value = F.col(rule.column) if rule.unique else F.lit(None)
        label = F.lit(f"{table}.{rule.column} {rule.rule}").alias("rule")
        return F.struct(
            label, value.cast("string").alias("value"), rule.broken.alias("broken")
        )

    checks_df = union_all(
        tables[name].select(
            F.inline(F.array(*(build_check(name, rule) for rule in rules)))
        )
        for name, rules in constraints.items()
    )
    counts_df = (
        checks_df.where("broken OR value IS NOT NULL")
        .groupBy(*checks_df.columns)
        .count()
    )
    _raise_on_violations(
        counts_df.where("broken OR count > 1").limit(_MAX_EXAMPLES_SHOWN)
    )


def require_referential_integrity(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Raise :class:`ConstraintViolation` if a non-null foreign key has no dimension row."""
    filtered_dimensions = {
        name: prefilter_by_keys(
            dimension, facts.select(F.col(name).alias("id")), ["id"]
        )
        for name, dimension in dimensions.items()
    }
    orphan_counts = audit_references(facts, filtered_dimensions).select(
        "column_name", "orphan_facts"
    )
    _raise_on_violations(orphan_counts.where("orphan_facts > 0"))


def require_no_new_orphans(
    foreign_key: str,
    before: tuple[DataFrame, DataFrame],
    after: tuple[DataFrame, DataFrame],
) -> None:
    """Raise if the (facts, dimension) pair ``after`` has more orphaned facts than ``before``."""
    orphans_before, orphans_after = (
        audit_references(facts, {foreign_key: dimension}).first()["orphan_facts"]
        for facts, dimension in (before, after)
    )
    if orphans_after > orphans_before:
        raise ConstraintViolation(
            f"the change would orphan {orphans_after - orphans_before} facts"
        )


def _raise_on_violations(violations_df: DataFrame) -> None:
    if violations := violations_df.collect():
        raise ConstraintViolation([row.asDict() for row in violations])
