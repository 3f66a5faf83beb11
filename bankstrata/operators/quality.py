"""Evaluate data quality rules in a single pass, and abort a load on critical failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from bankstrata.functions.sql import any_of, named_columns

SEVERITY_LEVELS = ("Critical", "Warning", "Info")
CRITICAL, WARNING, INFO = SEVERITY_LEVELS

HAS_CRITICAL_FAILURE = "_is_offender"

CHECK_STATUSES = ("Passed", "Warning", "Failed")
_STATUS_ON_FAILURE = {CRITICAL: "Failed", WARNING: "Failed", INFO: "Warning"}


@dataclass(frozen=True)
class Rule:
    """A data quality rule. A row fails if the SQL condition `fails_when` is true; null is not a failure."""

    name: str
    level: str
    fails_when: str
    description: str


@dataclass(frozen=True)
class CheckResult:
    """The outcome of one rule for one load."""

    check_name: str
    severity: str | None
    records_checked: int
    records_failed: int
    dq_status: str
    dq_description: str | None


class QualityGateError(Exception):
    """A critical rule failed, so the load must not write."""

    def __init__(self, code: int, failures: Sequence[CheckResult]):
        details = "; ".join(
            f"{failure.check_name}: {failure.dq_description}" for failure in failures
        )
        super().__init__(f"Quality gate {code} stopped the load. {details}")
        self.code = code


def with_failure_flags(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a failure flag per rule, and a non-null `HAS_CRITICAL_FAILURE` that is true if any critical rule fails."""
    failure_flags = (
        f"({rule.fails_when}) AS _fault_{index}" for index, rule in enumerate(rules)
    )
    is_critical = any_of(rule.fails_when for rule in rules if rule.level == CRITICAL)
    return df.selectExpr(
        "*", *failure_flags, f"{is_critical} IS TRUE AS {HAS_CRITICAL_FAILURE}"
    )


def build_rule_metrics(
    rules: Sequence[Rule], scope: str = "true", prefix: str = "checked"
) -> dict[str, str]:
    """Build checked and failed counts, for `agg` or `observe`, over `with_failure_flags` rows matching `scope`."""
    failure_counts = {
        f"{prefix}_{index}": f"count_if(_fault_{index} AND {scope})"
        for index in range(len(rules))
    }
    return {prefix: f"count_if({scope})", **failure_counts}


def build_check_results(
    rules: Sequence[Rule], metrics: Mapping[str, Any], prefix: str = "checked"
) -> list[CheckResult]:
    """Convert the evaluated `build_rule_metrics` aggregates into one result per rule."""
    return [
        _build_check_result(rule, metrics[prefix], metrics[f"{prefix}_{index}"])
        for index, rule in enumerate(rules)
    ]


def score(df: DataFrame, rules: Sequence[Rule]) -> list[CheckResult]:
    """Evaluate all rules in a single aggregation over `df` and return one result per rule."""
    (metrics,) = (
        with_failure_flags(df, rules)
        .agg(*named_columns(**build_rule_metrics(rules)))
        .collect()
    )
    return build_check_results(rules, metrics.asDict())


def enforce_quality_gate(results: Sequence[CheckResult], code: int) -> None:
    """Raise `QualityGateError` if a critical rule failed; warnings never stop a load."""
    failures = [result for result in results if result.severity == CRITICAL]
    if failures:
        raise QualityGateError(code, failures)


def _build_check_result(rule: Rule, checked: int, failed: int) -> CheckResult:
    if not failed:
        return CheckResult(rule.name, None, checked, 0, "Passed", None)
    description = f"{rule.description} in {failed} of {checked} rows"
    return CheckResult(
        rule.name,
        rule.level,
        checked,
        failed,
        _STATUS_ON_FAILURE[rule.level],
        description,
    )
