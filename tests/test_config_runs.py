"""Configs run as they stand: outputs, audit and run log agree with the source, and several persisted steps stay apart."""

from __future__ import annotations

from dataclasses import replace

from sluice.plans import config_runs as C
from sluice.plans.extract import extract
from sluice.plans.ledger import LEDGER_FULL_CONFIG, contract_run, ledger_spec, source_runner
from sluice.session import read_table


def test_every_config_lands_what_it_says(spark, sf_small, scratch):
    configs = read_table(spark, sf_small, "entity_configs").filter("entity = 'ledger'")
    ledger = read_table(spark, sf_small, "ledger_rows")
    report = {r.config_key.rsplit("/", 1)[1]: tuple(r)[1:] for r in C.run_configs(
        spark, configs, ledger, {"datetime": "ModifiedAt", "integer": "TxnId"}, scratch).collect()}
    recent = ledger.filter("ModifiedAt > '2025-12-31' and ModifiedAt <= '2026-01-30'")
    chunks = recent.selectExpr("ceil(timestampdiff(MICROSECOND, timestamp_ntz'2025-12-31', ModifiedAt) / 86400000000 / 7)").distinct().count()
    assert report["ledger.json"] == ("done", "parquet", chunks, recent.count())
    assert report["ledger_v1.json"] == ("done", "csv", 1, ledger.count())
    assert report["ledger_v2.json"] == ("done", "json", 0, 0)
    assert report["ledger_drift.json"][0] == "mismatch" and report["ledger_zero_chunk.json"][0] == "rejected"
    done = [r for r in report.values() if r[0] == "done"]
    assert spark.read.parquet(f"{scratch}/run_log").count() == len(done)
    audit = spark.read.parquet(f"{scratch}/row_counts")
    assert (audit.count(), audit.agg({"total_rows_loaded": "sum"}).first()[0]) == (sum(r[2] for r in done), sum(r[3] for r in done))


def test_a_failing_config_does_not_stop_the_others(spark, sf_small, scratch, monkeypatch):
    def fail_once(spark, configs, key, *rest):
        if key.endswith("ledger.json"):
            raise RuntimeError("made up for the test")
        return 1, 2

    monkeypatch.setattr(C, "run_config", fail_once)
    configs = read_table(spark, sf_small, "entity_configs").filter("entity = 'ledger'")
    report = {r[0].rsplit("/", 1)[1]: tuple(r)[1:] for r in C.run_configs(spark, configs, read_table(spark, sf_small, "ledger_rows"), {}, scratch).collect()}
    assert report["ledger.json"] == ("failed", "parquet", 0, 0) and report["ledger_v1.json"] == ("done", "csv", 1, 2)


def test_outputs_of_several_persisted_steps_stay_apart(spark, sf_small, scratch):
    spec, ledger = ledger_spec(spark, sf_small, LEDGER_FULL_CONFIG), read_table(spark, sf_small, "ledger_rows")
    step = spec.extraction_steps[0]
    spec = replace(spec, extraction_steps=(step, replace(step, priority=step.priority + 1, statement=(f"SELECT * FROM ({step.sql}) LIMIT 3",))))
    run = extract(spark, spec, source_runner(spark, spec, ledger), contract_run(), scratch, run_log_path=f"{scratch}/log")
    assert {r[0]: r[1] for r in run.landed(spark).groupBy("step").count().collect()} == {step.priority: ledger.count(), step.priority + 1: 3}
