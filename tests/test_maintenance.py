"""Compaction, range checksums and published versions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from dataclasses import replace

import pytest

from sluice.operators.published import publish, read_published
from sluice.plans import ledger as L
from sluice.plans import maintenance as M
from sluice.session import read_table


def check_plan(plan, most):
    held = defaultdict(list)
    for r in plan:
        held[r.compacted_file].append(r.rows)
    assert all(sum(x) <= most or len(x) == 1 for x in held.values())
    assert sum(sum(x) < most / 2 for x in held.values()) <= 1


def test_files_are_packed_within_bounds(spark):
    rng = random.Random(2)
    sizes = [(f"f{k}", rng.choice([1, 5, 40, 99, 100, 101, 150, 700])) for k in range(500)]
    plan = M.pack_files(spark.createDataFrame(sizes, "source_file string, rows long").repartition(7), 200).collect()
    assert sorted((r.source_file, r.rows) for r in plan) == sorted(sizes)
    check_plan(plan, 200)
    assert M.pack_files(spark.createDataFrame([("a", 3)], "source_file string, rows long")).count() == 1


def test_compaction_keeps_every_row_and_a_failed_one_the_old_files(spark, sf_mid, scratch, monkeypatch):
    path = f"{sf_mid}/ledger_landed.parquet"
    before = read_table(spark, sf_mid, "ledger_landed")
    publish(spark, scratch, [path], 1)
    read = lambda: read_published(spark, scratch, before.schema)
    with monkeypatch.context() as m:
        seen = iter([1, 2])
        m.setattr(M, "fingerprint", lambda rows: rows.limit(next(seen)).groupBy().count())
        with pytest.raises(RuntimeError, match="old files stay"):
            M.compact(spark, scratch, read())
    assert read().inputFiles() == before.inputFiles()
    plan = M.compact(spark, scratch, read()).collect()
    check_plan(plan, 2000)
    after = read()
    assert len(after.inputFiles()) == len({r.compacted_file for r in plan})
    assert after.exceptAll(before).count() == 0 and after.count() == before.count()


def test_only_ranges_that_differ_are_reported(spark):
    schema = "id long, a int, b int"
    source = spark.createDataFrame([(1, 1, None), (2, 2, 2), (11, 1, 1), (21, 5, 5), (21, 5, 5), (31, 1, 1), (None, 1, 1)], schema)
    target = spark.createDataFrame([(1, None, 1), (3, 2, 2), (11, 1, 1), (21, 5, 5), (41, None, None)], schema)
    got = sorted(tuple(r) for r in M.drifted_ranges(source, target, "id", 10).collect())
    assert got == [(0, 2, 2, 1, 1, 1), (20, 2, 1, 0, 0, 1), (30, 1, 0, 1, 0, 0), (40, 0, 1, 0, 1, 0)]


def test_catch_up_ends_when_the_statement_leaves_changes_out(spark, sf_small):
    spec = L.ledger_spec(spark, sf_small)
    steps = tuple(replace(s, statement=(*s.statement, " AND NOT ISVOIDED")) if s.flag else s for s in spec.extraction_steps)
    schema = read_table(spark, sf_small, "ledger_rows").schema
    at = lambda month, day: dt.datetime(2026, month, day)
    known = [{"TxnId": k, "ModifiedAt": t, "IsVoided": voided} for k, (t, voided) in enumerate([(at(1, 10), True), (at(3, 1), False), (at(6, 30), True)])]
    rows = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in known], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema))
    runs = M.catch_up_over_gaps(spark, rows, replace(spec, extraction_steps=steps), at(7, 2)).orderBy("run").collect()
    first, before = dt.datetime(2025, 12, 31), dt.timedelta(microseconds=1)
    assert [tuple(r)[1:] for r in runs] == [(first, first, at(1, 30), 0), (first, at(3, 1) - before, at(3, 31) - before, 1),
                                            (at(3, 1), at(6, 30) - before, at(7, 3), 0)]
