"""Rendering and running configured SQL steps.

A step's statement is a list of fragments joined with no separator. Placeholders
``{name}`` are filled from the entity's names, the run's ids and free parameters and,
per chunk, the watermark bounds; unknown placeholders stay as written. Enabled steps
run in ascending priority, and two enabled steps sharing a priority are rejected.
"""

from __future__ import annotations

import re
from typing import Mapping, Sequence

from pyspark.sql import DataFrame

from sluice.sources.sql import StatementRunner
from sluice.spec import EntitySpec, RunContext, Step, ordered_steps

_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def render(sql: str, variables: Mapping[str, object]) -> str:
    """Fill known ``{name}`` placeholders; others are left as written."""

    def fill(m: re.Match[str]) -> str:
        name = m.group(1)
        if name in variables and variables[name] is not None:
            return str(variables[name])
        return m.group(0)

    return _PLACEHOLDER.sub(fill, sql)


def step_variables(spec: EntitySpec, ctx: RunContext, **extra: object) -> dict[str, object]:
    out: dict[str, object] = dict(spec.identity)
    out.update(
        target_schema=spec.target_schema, target_table=spec.target_table,
        row_count_table=spec.row_count_table, output_file_type=spec.output_file_type,
    )
    out.update(ctx.variables())
    out.update(extra)
    return out


def run_setup_steps(runner: StatementRunner, steps: Sequence[Step], variables: Mapping[str, object]) -> list[str]:
    """Run every enabled step for its effect, in priority order; returns the rendered SQL."""
    done = []
    for s in ordered_steps(steps):
        sql = render(s.sql, variables)
        runner.execute(sql)
        done.append(sql)
    return done


def run_extraction_steps(runner: StatementRunner, steps: Sequence[Step], variables: Mapping[str, object],
                         predicates: Sequence[str] | None = None) -> list[tuple[Step, DataFrame]]:
    """Run enabled extraction steps in priority order.

    Persisted steps return their rows for landing; the others only set up state for
    later steps. `predicates`, one per range of the run, let a runner that reads over
    connections (JDBC) read the ranges in parallel.
    """
    landed = []
    for s in ordered_steps(steps):
        sql = render(s.sql, variables)
        if s.flag is True:
            landed.append((s, runner.query(sql, predicates=predicates) if predicates else runner.query(sql)))
        else:
            runner.execute(sql)
    return landed
