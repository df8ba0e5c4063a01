"""Ordered cleaning steps over named tables, and a per-step audit of issues and scores.

``apply_steps`` chains operators into one lazy plan per table; nothing runs
until a result is written or counted. ``cleaning_audit`` saves each
step's tables, so measuring step n reads step n's saved table and never
recomputes the steps before it; each step is measured by a few single-row
aggregates, and only those numbers (three per step) reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sparkclean.functions.currency import convert_to_usd
from sparkclean.functions.missing import column_type
from sparkclean.operators import casts, dedup, integrity, normalize, nulls, outliers
from sparkclean.operators.fixes import apply_fixes, apply_merge_requests
from sparkclean.plans import quality
from sparkclean.session import new_run_dir


@dataclass(frozen=True)
class Step:
    """One cleaning step: run operator ``op`` with ``args`` on table ``table``."""

    table: str
    op: str
    args: Mapping[str, object] = field(default_factory=dict)


def _remove_orphans(tables, df, fk, parent, pk):
    return integrity.remove_orphans(df, fk, tables[parent], pk)


def _apply_fixes(tables, df, fixes, columns=("age", "balance"), whole=()):
    return apply_fixes(df, tables[fixes], tuple(columns), whole=tuple(whole))


def _parse_prices(tables, df, column="price", mode="strip"):
    return normalize.parse_prices(df, column, mode, target=column)


def _convert_currency(tables, df, amount="balance", currency="currency"):
    return df.withColumns({amount: convert_to_usd(F.col(amount), F.col(currency)), currency: F.lit("USD")})


def _normalize_dates(tables, df, column="join_date"):
    return normalize.normalize_dates(df, column, "_parsed").drop("_parsed")


def _plain(fn: Callable) -> Callable:
    return lambda tables, df, **kw: fn(df, **kw)


OPERATORS: dict[str, Callable[..., DataFrame]] = {
    "fill_nulls": _plain(nulls.fill_nulls),
    "fill_defaults": _plain(nulls.fill_defaults),
    "drop_nulls_column": _plain(nulls.drop_nulls_column),
    "drop_nulls_any": _plain(nulls.drop_nulls_any),
    "dedup_exact": _plain(dedup.dedup_exact),
    "dedup_casefold": _plain(dedup.dedup_casefold),
    "dedup_on_key": _plain(dedup.dedup_on_key),
    "normalize_dates": _normalize_dates,
    "normalize_phones": _plain(normalize.normalize_phones),
    "normalize_lower": _plain(normalize.normalize_lower),
    "normalize_upper": _plain(normalize.normalize_upper),
    "parse_prices": _parse_prices,
    "cast_int": _plain(casts.cast_int),
    "cast_float": _plain(casts.cast_float),
    "cast_string": _plain(casts.cast_string),
    "remove_orphans": _remove_orphans,
    "fix_values": lambda tables, df, key, column, fixes: outliers.fix_values(df, key, column, tables[fixes]),
    "apply_fixes": _apply_fixes,
    "convert_currency": _convert_currency,
    "apply_merge_requests": lambda tables, df, requests: apply_merge_requests(df, tables[requests])[0],
}


def apply_steps(tables: Mapping[str, DataFrame], steps: Sequence[Step]) -> dict[str, DataFrame]:
    """Apply ``steps`` in order and return every table, changed or not.

    Order matters: a later step sees the tables as earlier steps left them.
    An unknown table or operator fails before any data is read.
    """
    current = dict(tables)
    for step in steps:
        if step.table not in current:
            raise ValueError(f"unknown table {step.table!r}; tables are {sorted(current)}")
        if step.op not in OPERATORS:
            raise ValueError(f"unknown operator {step.op!r}; operators are {sorted(OPERATORS)}")
        current[step.table] = OPERATORS[step.op](current, current[step.table], **dict(step.args))
    return current


def write_steps(tables: Mapping[str, DataFrame], steps: Sequence[Step], path: str) -> dict[str, DataFrame]:
    """Apply ``steps`` in order, write every table below the new folder ``path`` and return them read back."""
    written = {}
    for name, df in apply_steps(tables, steps).items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
        written[name] = df.sparkSession.read.parquet(f"{path}/{name}")
    return written


#: Operators that rewrite cells and keep every row: the arguments that name the columns, with their defaults.
CELL_OPERATORS: dict[str, dict[str, str | tuple[str, ...] | None]] = {
    "fill_nulls": {"column": None},
    "fill_defaults": {"defaults": tuple(nulls.PEOPLE_DEFAULTS)},
    "normalize_dates": {"column": "join_date"},
    "normalize_phones": {"column": "phone"},
    "normalize_lower": {"column": None},
    "normalize_upper": {"column": None},
    "parse_prices": {"column": "price"},
    "cast_int": {"column": None},
    "cast_float": {"column": None},
    "cast_string": {"column": None},
    "fix_values": {"column": None},
    "apply_fixes": {"columns": ("age", "balance")},
    "convert_currency": {"amount": "balance", "currency": "currency"},
}


def _rewritten(step: Step) -> list[str]:
    """The columns whose cells ``step`` may change; none for an operator that removes rows."""
    columns: list[str] = []
    for name, default in CELL_OPERATORS.get(step.op, {}).items():
        value = step.args.get(name, default)
        columns += [value] if isinstance(value, str) else list(value or ())
    return columns

STEP_REPORT_SCHEMA = (
    "step_no int, table_name string, action string, success boolean, row_count bigint, affected bigint, "
    "issues_remaining bigint, score double"
)


def _changed_cells(before: str, column: str, df: DataFrame) -> Column:
    """Number of rows in which the two columns differ; numbers are compared by value."""
    numbers = all(isinstance(column_type(df, c), NumericType) for c in (before, column))
    old, new = (F.col(c).cast("double" if numbers else "string") for c in (before, column))
    return F.count_if(~old.eqNullSafe(new))


def audit_steps(tables: Mapping[str, DataFrame], steps: Sequence[Step],
                path: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(report, tables): run ``steps`` in order, with one report row per step, and write every table.

    ``affected`` counts the cells whose value changed for an operator that rewrites cells,
    and the rows removed for any other. A step that cannot be used fails: it names a table,
    column or operator that does not exist, lacks an argument or gives one that does not
    fit. It changes nothing, and the run goes on; where its table is unknown, the counts
    after it are null. Each step's table is saved below the new folder ``path``, and all
    tables as the last step left them below ``path``/tables.
    """
    current, rows, judge = dict(tables), [], quality.Judge(tables)
    spark = next(iter(tables.values())).sparkSession
    for no, step in enumerate(steps, 1):
        if step.table not in current:
            rows.append((no, step.table, step.op, False, None, 0, None, None))
            continue
        before, affected = current[step.table], 0
        columns = _rewritten(step)
        kept = {f"_before_{c}": c for c in columns}
        try:
            source = before.withColumns({old: F.col(c) for old, c in kept.items()}) if kept else before
            changed = apply_steps({**current, step.table: source}, [step])[step.table]
            success = True
        except (AnalysisException, KeyError, TypeError, ValueError):
            success = False
        if success:
            changed.write.mode("errorifexists").parquet(f"{path}/step-{no}/{step.table}")
            changed = spark.read.parquet(f"{path}/step-{no}/{step.table}")
            if kept:
                affected = sum(changed.agg(*[_changed_cells(old, c, changed) for old, c in kept.items()]).first())
                changed = changed.drop(*kept)
            else:
                affected = before.count() - changed.count()
            current[step.table] = changed
        issues, score = judge.table(step.table, current)
        rows.append((no, step.table, step.op, success, current[step.table].count(), affected, issues, float(score)))
    return spark.createDataFrame(rows, STEP_REPORT_SCHEMA), write_steps(current, [], f"{path}/tables")


#: The scripted cleaning of each scenario: steps in order, each with the name it is reported under.
SCRIPTS: dict[str, list[tuple[str, Step]]] = {
    "completeness": [
        (f"fill_{c}", Step("people", "fill_nulls", {"column": c, "value": nulls.PEOPLE_DEFAULTS[c]})) for c in quality.TRACKED
    ],
    "consistency": [
        (op, Step("contacts", op)) for op in ("dedup_exact", "dedup_casefold", "normalize_dates", "normalize_phones")
    ],
    "integrity": [
        ("cast_age", Step("accounts", "cast_int", {"column": "age"})),
        ("parse_prices", Step("purchases", "parse_prices")),
        ("remove_orphans", Step("purchases", "remove_orphans", {"fk": "customer_id", "parent": "accounts", "pk": "id"})),
        ("fix_age", Step("accounts", "apply_fixes", {"fixes": "account_fixes", "columns": ("age",), "whole": ("age",)})),
        ("fix_balance", Step("accounts", "apply_fixes", {"fixes": "account_fixes", "columns": ("balance",)})),
        ("convert_currency", Step("accounts", "convert_currency")),
    ],
}

#: The tables that each scenario's score looks at.
SCENARIO_TABLES = {"completeness": ("people",), "consistency": ("contacts",), "integrity": ("accounts", "purchases")}

AUDIT_SCHEMA = (
    "scenario string, step_no int, action string, row_count bigint, issues_remaining bigint, score double"
)


def run_step(tables: Mapping[str, DataFrame], step: Step) -> dict[str, DataFrame]:
    """``tables`` after ``step``, with the changed one saved by columns, since most readers need few of them."""
    changed = apply_steps(tables, [step])[step.table]
    path = new_run_dir(changed.sparkSession, "run_step")
    changed.write.parquet(path)
    return {**tables, step.table: changed.sparkSession.read.schema(changed.schema).parquet(path)}


def cleaning_audit(people: DataFrame, contacts: DataFrame, accounts: DataFrame, purchases: DataFrame,
                   fixes: DataFrame) -> DataFrame:
    """One row per (scenario, step_no): rows, remaining issues and score after each scripted step."""
    raw = {"people": people, "contacts": contacts, "accounts": accounts, "purchases": purchases, "account_fixes": fixes}
    judge, rows = quality.Judge(raw), []
    for scenario, script in SCRIPTS.items():
        current, names = raw, SCENARIO_TABLES[scenario]
        for no, (action, step) in enumerate([("start", None), *script]):
            if step is not None:
                current = run_step(current, step)
            issues, score = judge.table(names[0], current)
            count = sum(current[name].count() for name in names)
            rows.append((scenario, no, action, count, issues, round(float(score), 4)))
    return people.sparkSession.createDataFrame(rows, AUDIT_SCHEMA)
