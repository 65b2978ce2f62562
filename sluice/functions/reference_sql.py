"""DuckDB SQL fragments that state the landing decode rules, for reference queries.

Reference queries restate what a job returns in plain SQL over the same tables, so
that tests can compare the two. These fragments mirror :mod:`sluice.functions.codec`.
"""

from __future__ import annotations

SENTINEL = "NULL_VALUE"

# declared ledger column -> decode kind
LEDGER_TYPES = {
    "TXNID": "bigint", "ACCOUNTID": "bigint", "BRANCHCODE": "text", "TXNTYPE": "text", "AMOUNT": "decimal",
    "CURRENCY": "text", "MEMO": "text", "ISVOIDED": "boolean", "SCORE": "double", "CREATEDAT": "timestamp",
    "MODIFIEDAT": "timestamp", "ROWVERSION": "int",
}
LEDGER_COLUMNS = list(LEDGER_TYPES)
TYPED_COLUMNS = [c for c, k in LEDGER_TYPES.items() if k != "text"]


def trimmed(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def decoded(c: str, kind: str) -> str:
    """SQL value of landed text column `c` decoded as `kind` (null when null or bad)."""
    t = trimmed(c)
    if kind == "text":
        return f"(CASE WHEN {c} <> '{SENTINEL}' THEN {c} END)"
    value, shape = _value_and_shape(t, kind)
    return f"(CASE WHEN {c} <> '{SENTINEL}' AND {shape} THEN {value} END)"


def is_bad(c: str, kind: str) -> str:
    """SQL condition: landed text `c` is neither the sentinel nor a valid `kind` value."""
    if kind == "text":
        return "false"
    value, shape = _value_and_shape(trimmed(c), kind)
    return f"({c} <> '{SENTINEL}' AND NOT coalesce({shape} AND ({value}) IS NOT NULL, false))"


def _value_and_shape(t: str, kind: str) -> tuple[str, str]:
    if kind in ("bigint", "int"):
        target = "BIGINT" if kind == "bigint" else "INTEGER"
        return (f"TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS {target})",
                f"regexp_full_match({t}, '[+-]?[0-9]+(\\.0+)?')")
    if kind == "decimal":
        return f"TRY_CAST({t} AS DECIMAL(18,2))", f"regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]{{1,2}})?')"
    if kind == "double":
        return (f"TRY_CAST({t} AS DOUBLE)",
                f"regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')")
    if kind == "boolean":
        return f"(lower({t}) = 'true')", f"lower({t}) IN ('true', 'false')"
    if kind == "timestamp":
        return (f"TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP)",
                f"regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')")
    raise ValueError(kind)


def decoded_ledger_select(prefix: str = "") -> str:
    """Select list of the decoded declared ledger columns."""
    return ", ".join(f"{decoded(prefix + c, k)} AS {c}" for c, k in LEDGER_TYPES.items())


def any_bad_ledger(prefix: str = "") -> str:
    return " OR ".join(is_bad(prefix + c, LEDGER_TYPES[c]) for c in TYPED_COLUMNS)


# Runs of ledger_landed that hold no undecodable value, as a DuckDB CTE body.
ACCEPTED_RUNS = f"""
SELECT DISTINCT PIPELINE_RUN_ID FROM ledger_landed
EXCEPT
SELECT DISTINCT PIPELINE_RUN_ID FROM ledger_landed WHERE {any_bad_ledger()}
"""

# Decoded rows of accepted runs, with lineage.
ACCEPTED_ROWS = f"""
SELECT {decoded_ledger_select()}, PIPELINE_RUN_ID, JOB_RUN_ID, TRY_CAST(JOB_RUN_AT AS TIMESTAMP) AS JOB_RUN_AT
FROM ledger_landed WHERE PIPELINE_RUN_ID IN ({ACCEPTED_RUNS})
"""

# Newest accepted version per transaction.
UPSERT_TARGET = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY TXNID ORDER BY MODIFIEDAT DESC NULLS LAST, JOB_RUN_AT DESC NULLS LAST,
                               ROWVERSION DESC NULLS LAST, PIPELINE_RUN_ID DESC) AS rn
  FROM ({ACCEPTED_ROWS})
) WHERE rn = 1
"""


def slice_label_sql(ts: str, minutes: int) -> str:
    """``HHMM-HHMM`` label of the intraday slice of `ts`, as DuckDB SQL."""
    lo = f"(((hour({ts}) * 60 + minute({ts})) // {minutes}) * {minutes})"
    hi = f"least({lo} + {minutes}, 1440)"
    return f"printf('%02d%02d-%02d%02d', {lo} // 60, {lo} % 60, {hi} // 60, {hi} % 60)"


# Decoded rows of ledger_landed that hold no undecodable value, row by row.
DECODABLE_ROWS = f"""
SELECT {decoded_ledger_select()}, PIPELINE_RUN_ID, JOB_RUN_ID, TRY_CAST(JOB_RUN_AT AS TIMESTAMP) AS JOB_RUN_AT,
       source_file
FROM ledger_landed WHERE NOT ({any_bad_ledger()})
"""


def _text(expr: str) -> str:
    return f"coalesce(CAST({expr} AS VARCHAR), '{SENTINEL}')"


# Landing text of ledger_rows columns, in declared order, then the lineage of run-001/job-001.
LANDED_TEXT_SELECT = ", ".join([
    f"{_text('TxnId')} AS TXNID", f"{_text('AccountId')} AS ACCOUNTID", f"{_text('BranchCode')} AS BRANCHCODE",
    f"{_text('TxnType')} AS TXNTYPE", f"{_text('Amount')} AS AMOUNT", f"{_text('Currency')} AS CURRENCY",
    f"{_text('Memo')} AS MEMO", f"{_text('IsVoided')} AS ISVOIDED",
    f"{_text('CASE WHEN isnan(Score) THEN NULL ELSE Score END')} AS SCORE", f"{_text('CreatedAt')} AS CREATEDAT",
    f"{_text('ModifiedAt')} AS MODIFIEDAT", f"{_text('RowVersion')} AS ROWVERSION",
    "'run-001' AS PIPELINE_RUN_ID", "'job-001' AS JOB_RUN_ID", "'2026-07-02 00:00:00' AS JOB_RUN_AT",
])

# Source rows as a load of their landing restores them: NaN and sentinel text become null.
SOURCE_AS_LOADED = """
SELECT TxnId AS TXNID, AccountId AS ACCOUNTID, nullif(BranchCode, 'NULL_VALUE') AS BRANCHCODE,
       nullif(TxnType, 'NULL_VALUE') AS TXNTYPE, Amount AS AMOUNT, nullif(Currency, 'NULL_VALUE') AS CURRENCY,
       nullif(Memo, 'NULL_VALUE') AS MEMO, IsVoided AS ISVOIDED, CASE WHEN isnan(Score) THEN NULL ELSE Score END AS SCORE,
       CreatedAt AS CREATEDAT, ModifiedAt AS MODIFIEDAT, RowVersion::INTEGER AS ROWVERSION
FROM ledger_rows
"""


def chunk_number_sql(ts: str, start: str, days: int) -> str:
    return f"floor((epoch_us({ts}) - epoch_us(TIMESTAMP '{start}') - 1) / ({days} * 86400000000))::INTEGER"
