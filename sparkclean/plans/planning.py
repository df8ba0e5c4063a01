"""Short cleaning plans that score as high as the scripted ones.

A plan starts as the whole script of a scenario. Steps are left out one after another for
as long as the rest still reaches the script's score. In the end no step can be left out.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sparkclean.plans import quality
from sparkclean.plans.pipeline import SCENARIO_TABLES, SCRIPTS, apply_steps, run_step

PLAN_SCHEMA = "scenario string, step_no int, audit_step int, action string, score double"


def plan_cleaning(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(scenario, step_no, audit_step, action, score): the steps of each plan, after a row for the raw tables.

    audit_step is the step's place in the script; score is the scenario's after the step.
    """
    judge, rows = quality.Judge(tables), []
    for scenario, script in SCRIPTS.items():
        table = SCENARIO_TABLES[scenario][0]

        saved = {(): tables}

        def after(steps: tuple[int, ...], script=script, saved=saved) -> Mapping[str, DataFrame]:
            """The tables after ``steps``, which are run once however often they are asked for."""
            if steps not in saved:
                saved[steps] = run_step(after(steps[:-1]), script[steps[-1]][1])
            return saved[steps]

        def final_score(done: list[int], rest: list[int], script=script, table=table, after=after) -> float:
            return round(judge.table(table, apply_steps(after(tuple(done)), [script[i][1] for i in rest]))[1], 4)

        plan = list(range(len(script)))
        goal, tried = final_score([], plan), 0
        # A step that was needed once may not be after others have gone, so it is tried again.
        position = 0
        while tried < len(plan):
            position %= len(plan)
            done, rest = plan[:position], plan[position + 1 :]
            if final_score(done, rest) >= goal:
                plan, tried = done + rest, 0
            else:
                position, tried = position + 1, tried + 1
        rows.append((scenario, 0, 0, "start", final_score([], [])))
        for number, i in enumerate(plan, 1):
            rows.append((scenario, number, i + 1, script[i][0], final_score(plan[:number], [])))
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, PLAN_SCHEMA)
