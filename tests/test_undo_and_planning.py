"""Undone cleanup changes and short cleaning plans keep their laws."""

from __future__ import annotations

import math

import pytest

from sparkclean.operators.history import change_log
from sparkclean.operators.undo import undo_changes
from sparkclean.plans import jobs, pipeline, quality

SCHEMA = "id bigint, city string, age double"
REQUEST = "id bigint, column_name string"


def plain(df):
    return {r.id: tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()}


@pytest.fixture()
def tables(spark):
    raw = spark.createDataFrame([(1, None, float("nan")), (2, "Rome", 44.5), (3, "Oslo", 5.0), (4, "bonn", None)], SCHEMA)
    cleaned = spark.createDataFrame([(1, "Unknown", 0), (2, "Rome", 44), (4, "Bonn", None)], "id bigint, city string, age bigint")
    return raw, cleaned, change_log("t", raw, cleaned)


@pytest.mark.parametrize("asked,changed", [
    ([], {}),
    ([(None, None)], {1: (1, None, None), 2: (2, "Rome", 44.5), 3: (3, "Oslo", 5.0), 4: (4, "bonn", None)}),
    ([(1, "city"), (1, "city"), (2, "city"), (9, None), (3, "age")], {1: (1, None, 0.0)}),
    ([(3, "id"), (4, None)], {3: (3, "Oslo", 5.0), 4: (4, "bonn", None)}),
    ([(None, "age"), (4, "City")], {1: (1, "Unknown", None), 2: (2, "Rome", 44.5)}),
])
def test_requests_choose_changes(spark, tables, asked, changed):
    raw, cleaned, log = tables
    got = undo_changes(raw, cleaned, log, spark.createDataFrame(asked, REQUEST))
    assert got.schema == raw.schema
    assert plain(got) == {1: (1, "Unknown", 0.0), 2: (2, "Rome", 44.0), 4: (4, "Bonn", None)} | changed


def test_undone_tables(spark, sf001):
    rows = jobs.undo_cleanup(spark, sf001).checkpoint()
    assert rows.count() == rows.select("table_name", "id").distinct().count()
    # One request takes back every change of people.score.
    people = jobs._read(spark, sf001, "people").select("id", "score")
    got = rows.filter("table_name = 'people'").select("id", "score")
    assert plain(got) == plain(people)


def test_plans_reach_the_scripted_score_and_need_each_step(spark, sf0001):
    names = ("people", "contacts", "accounts", "purchases", "account_fixes")
    tables = dict(zip(names, jobs._read(spark, sf0001, *names), strict=True))
    plans, judge = {}, quality.Judge(tables)
    for r in sorted(jobs.plan_cleaning(spark, sf0001).collect()):
        plans.setdefault(r.scenario, []).append(r)
    audit = {(r.scenario, r.step_no): r for r in jobs.cleaning_audit(spark, sf0001).collect()}
    for scenario, plan in plans.items():
        script, table = pipeline.SCRIPTS[scenario], pipeline.SCENARIO_TABLES[scenario][0]
        assert [r.step_no for r in plan] == list(range(len(plan)))
        assert plan[0].score == audit[scenario, 0].score and plan[-1].score >= audit[scenario, len(script)].score
        steps = [script[r.audit_step - 1] for r in plan[1:]]
        assert [a for a, _ in steps] == [r.action for r in plan[1:]]
        for left_out in range(len(steps)):
            rest = [s for i, (_, s) in enumerate(steps) if i != left_out]
            assert round(judge.table(table, pipeline.apply_steps(tables, rest))[1], 4) < plan[-1].score


def test_steps_that_stay_in_a_plan_are_run_once(spark, monkeypatch):
    from sparkclean.plans import planning

    tried, run = [], []

    class Count:
        """Scores a scenario by the number of steps run, so that every step is needed."""

        def __init__(self, raw):
            pass

        def table(self, name, now):
            return 0, float(len(now["ran"]))

    def ran(tables, steps, log):
        log.extend(steps)
        return {**tables, "ran": [*tables["ran"], *steps]}

    monkeypatch.setattr(planning.quality, "Judge", Count)
    monkeypatch.setattr(planning, "apply_steps", lambda tables, steps: ran(tables, steps, tried))
    monkeypatch.setattr(planning, "run_step", lambda tables, step: ran(tables, [step], run))
    sizes = [len(script) for script in planning.SCRIPTS.values()]
    plan = planning.plan_cleaning({"people": spark.range(1), "ran": []})
    assert plan.count() == sum(sizes) + len(sizes)
    assert len(run) == sum(sizes)
    assert len(tried) == sum(n + n * (n - 1) // 2 for n in sizes)
