"""Data-quality check definitions for named models, and a runner that executes them together."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    from_json,
    inline,
    lit,
    when,
)

from funnelmart.functions.numbers import count_where
from funnelmart.operators.unions import union_all
from funnelmart.quality import violations
from funnelmart.scratch import checkpointed

# Resolves the name of a source, staging model or mart to its DataFrame.
ModelResolver = Callable[[str], DataFrame]

CHECK_KEY = ("model", "column_name", "check_name")


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data-quality check on one or more columns of a model."""

    model: str
    columns: tuple[str, ...]
    name: str

    @property
    def key(self) -> tuple[str, str, str]:
        """The check's unique key in a report, in ``CHECK_KEY`` order."""
        return self.model, ",".join(self.columns), self.name

    @abstractmethod
    def violations(self, resolve_model: ModelResolver) -> DataFrame:
        """Return the rows or values that violate the check."""

    def tally(self) -> Column | None:
        """Return an aggregate expression that counts failures, or None if not supported."""
        return None

    def count_failures(self, resolve_model: ModelResolver) -> DataFrame:
        """Return one row with the ``failures`` count. Used when ``tally`` returns None."""
        return self.violations(resolve_model).agg(count("*").alias("failures"))


@dataclass(frozen=True)
class RowRule(Check):
    """Counts one failure per row matching the ``offends`` predicate. Use it for custom rules.

    ``row_id`` overrides the model's default id column for reporting violating rows.
    """

    offends: violations.Offends
    row_id: str | None = None

    def violations(self, resolve_model: ModelResolver) -> DataFrame:
        return violations.find_violating_rows(
            resolve_model(self.model), self.columns, self.offends
        )

    def condition(self) -> Column:
        """Return a boolean expression that is true for rows violating the rule."""
        return self.offends(*map(col, self.columns))

    def tally(self) -> Column:
        return count_where(self.condition())


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per distinct non-null value that is not in ``accepted``."""

    accepted: tuple

    def violations(self, resolve_model: ModelResolver) -> DataFrame:
        return violations.find_unaccepted_values(
            resolve_model(self.model), *self.columns, self.accepted
        )

    def tally(self) -> Column:
        value = col(*self.columns)
        return count_distinct(when(~value.isin(*self.accepted), value))


@dataclass(frozen=True)
class Unique(Check):
    """Counts one failure per duplicated non-null value."""

    def violations(self, resolve_model: ModelResolver) -> DataFrame:
        return violations.find_duplicate_values(
            resolve_model(self.model), *self.columns
        )


@dataclass(frozen=True)
class UniqueCombination(Check):
    """Counts one failure per duplicated combination of values, including nulls."""

    def violations(self, resolve_model: ModelResolver) -> DataFrame:
        return violations.find_duplicate_combinations(
            resolve_model(self.model), self.columns
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Counts one failure per row whose non-null foreign key is missing from the parent model."""

    parent: str
    parent_column: str

    def violations(self, resolve_model: ModelResolver) -> DataFrame:
        child_df = resolve_model(self.model)
        parent_df = resolve_model(self.parent)
        return violations.find_orphaned_values(
            child_df, *self.columns, parent_df, self.parent_column
        )

    def count_failures(self, resolve_model: ModelResolver) -> DataFrame:
        orphan_count = coalesce(F.sum("n_records"), lit(0))
        return self.violations(resolve_model).agg(orphan_count.alias("failures"))


def not_null(model: str, *columns: str) -> list[RowRule]:
    """Create a not-null check for each column."""
    return [RowRule(model, (name,), "not_null", violations.is_null) for name in columns]


def non_negative(model: str, *columns: str) -> list[RowRule]:
    """Create a non-negative check for each column."""
    return [
        RowRule(model, (name,), "non_negative", violations.is_negative)
        for name in columns
    ]


def accepted_values(model: str, column: str, accepted: Sequence) -> Check:
    """Create a check that a column contains only accepted values or null."""
    return AcceptedValues(model, (column,), "accepted_values", tuple(accepted))


def unique(model: str, column: str) -> Check:
    """Create a check that a column's non-null values are unique."""
    return Unique(model, (column,), "unique")


def unique_combination(model: str, *columns: str) -> Check:
    """Create a check that the columns form a unique composite key."""
    return UniqueCombination(model, columns, "unique_combination")


def relationship(
    model: str, column: str, parent: str, parent_column: str | None = None
) -> Check:
    """Create a referential integrity check: every non-null value must exist in the parent model."""
    return Relationship(
        model, (column,), "relationships", parent, parent_column or column
    )


@dataclass(frozen=True)
class CheckReport:
    """One row per check, with ``failures``, ``passed`` and the row count in ``model_rows``."""

    rows: DataFrame

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return self.failed.isEmpty()

    @property
    def failed(self) -> DataFrame:
        """The report rows for failed checks."""
        return self.rows.filter(~col("passed"))


def run_checks(
    resolve_model: ModelResolver,
    checks: Sequence[Check],
    only: Collection[str] | None = None,
) -> CheckReport:
    """Run all checks, or those for the models in ``only``. A failed check does not stop the rest.

    A model's row rules and accepted-values checks share one scan. Each check that needs a group-by
    or join reads just its own columns, and models that no selected check needs are never read.
    """
    checks_by_model = _select_checks(checks, only)
    resolve_model = cache(resolve_model)
    counts = union_all(
        df
        for model_checks in checks_by_model.values()
        for df in _count_failures(resolve_model, model_checks)
    )
    keys = from_json("keys", "array<struct<column_name: string, check_name: string>>")
    exploded_results = inline(arrays_zip(keys, "failures")).alias("key", "failures")
    report_df = (
        counts.withColumn(
            "model_rows", F.max("model_rows").over(Window.partitionBy("model"))
        )
        .select("model", exploded_results, "model_rows")
        .withColumn("passed", col("failures") == 0)
        .select("model", "key.*", "failures", "passed", "model_rows")
    )
    return CheckReport(checkpointed(report_df))


def group_by_model(checks: Sequence[Check]) -> dict[str, list[Check]]:
    """Group checks by model name."""
    checks_by_model: dict[str, list[Check]] = {}
    for check in checks:
        checks_by_model.setdefault(check.model, []).append(check)
    return checks_by_model


def _select_checks(
    checks: Sequence[Check], only: Collection[str] | None
) -> dict[str, list[Check]]:
    if len({check.key for check in checks}) < len(checks):
        raise ValueError("Two checks have the same model, columns and name.")
    checks_by_model = group_by_model(checks)
    model_names = list(checks_by_model if only is None else only)
    unknown_models = [name for name in model_names if name not in checks_by_model]
    if unknown_models or not model_names:
        raise ValueError(
            f"No checks are declared for {unknown_models}; choose from {list(checks_by_model)}."
        )
    return {name: checks_by_model[name] for name in model_names}


def _count_failures(
    resolve_model: ModelResolver, checks: Sequence[Check]
) -> list[DataFrame]:
    """Return single-row results for a model: one for the shared scan, then one per other check."""
    model = checks[0].model
    count_exprs = {check: check.tally() for check in checks}
    shared_scan_exprs = {
        check: expr for check, expr in count_exprs.items() if expr is not None
    }
    shared_scan_result = resolve_model(model).agg(
        *_build_result_columns(model, shared_scan_exprs, model_rows=count("*"))
    )
    standalone_results = [
        check.count_failures(resolve_model).select(
            *_build_result_columns(model, {check: "failures"}, lit(None))
        )
        for check in checks
        if check not in shared_scan_exprs
    ]
    return [shared_scan_result, *standalone_results]


def _build_result_columns(
    model: str, failure_counts: Mapping[Check, Column | str], model_rows: Column
) -> list[Column]:
    keys_json = json.dumps(
        [dict(zip(CHECK_KEY, check.key)) for check in failure_counts]
    )
    return [
        lit(model).alias("model"),
        lit(keys_json).alias("keys"),
        array(*failure_counts.values()).alias("failures"),
        model_rows.alias("model_rows"),
    ]
