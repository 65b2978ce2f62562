"""Conforming extracted rows to the landing contract.

In order: normalise column names, check them against the declared list (names and
order), turn every value into landing text with nulls and NaN as the sentinel, and
append the run lineage columns. Everything happens in one projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.codec import NULL_SENTINEL, normalize_name, to_landing_text
from sluice.spec import RunContext

LINEAGE_COLUMNS = ("PIPELINE_RUN_ID", "JOB_RUN_ID", "JOB_RUN_AT")


class ColumnContractError(ValueError):
    """Extracted columns differ from the declared list in names or order."""

    def __init__(self, report: "ContractReport"):
        self.report = report
        super().__init__(
            "column contract mismatch: "
            f"missing={report.missing} extra={report.extra} misplaced={report.misplaced} "
            f"collisions={report.collisions}"
        )


@dataclass(frozen=True)
class ContractReport:
    matches: bool
    missing: list[str] = field(default_factory=list)
    extra: list[str] = field(default_factory=list)
    misplaced: list[str] = field(default_factory=list)
    collisions: list[str] = field(default_factory=list)


def compare_columns(source: list[str], declared: list[str]) -> ContractReport:
    """Compare normalised source and declared column lists by name and position."""
    src = [normalize_name(c) for c in source]
    dec = [normalize_name(c) for c in declared]
    missing = [c for c in dec if c not in src]
    extra = [c for c in src if c not in dec]
    misplaced: list[str] = []
    for i, c in enumerate(dec):
        if c in src and src.index(c) != i and c not in misplaced:
            misplaced.append(c)
    collisions = sorted({c for c in dec if dec.count(c) > 1})
    return ContractReport(src == dec, missing, extra, misplaced, collisions)


def contract_report_columns(declared: Column, source: list[str]) -> dict[str, Column]:
    """The same comparison as column expressions over an array of declared names."""
    src = F.array(*[F.lit(normalize_name(c)) for c in source])
    dec = F.transform(declared, lambda n: F.upper(F.regexp_replace(n, " ", "")))

    def in_src(x: Column) -> Column:
        return F.array_contains(src, x)

    return {
        "matches": F.coalesce(dec == src, F.lit(False)),
        "missing": F.filter(dec, lambda x: ~in_src(x)),
        "extra": F.filter(src, lambda x: ~F.array_contains(dec, x)),
        "misplaced": F.array_distinct(
            F.filter(dec, lambda x, i: in_src(x) & (F.array_position(src, x) != i + 1))
        ),
        "collisions": F.array_sort(
            F.array_distinct(F.filter(dec, lambda x: F.size(F.filter(dec, lambda y: y == x)) > 1))
        ),
    }


def normalize_columns(df: DataFrame) -> DataFrame:
    """Upper-case column names and remove spaces; names that collide are rejected."""
    names = [normalize_name(c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ColumnContractError(ContractReport(False, collisions=dupes))
    return df.toDF(*names)


def enforce_column_contract(df: DataFrame, declared: list[str]) -> DataFrame:
    """Pass the rows through if the columns equal the declared list in order, else raise."""
    report = compare_columns(df.columns, declared)
    if not report.matches:
        raise ColumnContractError(report)
    return df


def landing_columns(df: DataFrame, ctx: RunContext, sentinel: str = NULL_SENTINEL, keep: tuple[str, ...] = ()) -> list[Column]:
    """Projection turning every column into landing text, followed by the lineage columns."""
    cols = [F.col(k) for k in keep]
    for f in df.schema.fields:
        if f.name in keep:
            continue
        cols.append(to_landing_text(F.col(f"`{f.name}`"), f.dataType, sentinel).alias(f.name))
    cols += [
        F.lit(ctx.pipeline_run_id).alias("PIPELINE_RUN_ID"),
        F.lit(ctx.job_run_id).alias("JOB_RUN_ID"),
        F.lit(ctx.run_at_text).alias("JOB_RUN_AT"),
    ]
    return cols


def conform(df: DataFrame, declared: list[str], ctx: RunContext, keep: tuple[str, ...] = (),
            sentinel: str = NULL_SENTINEL) -> DataFrame:
    """Normalise, enforce the declared column list, encode as text and add lineage.

    Columns in `keep` (such as the chunk number) pass through untouched and are not
    part of the contract.
    """
    kept = df.select(*keep) if keep else None
    body = normalize_columns(df.drop(*keep)) if keep else normalize_columns(df)
    enforce_column_contract(body, declared)
    if kept is not None:
        df = df.toDF(*[c if c in keep else normalize_name(c) for c in df.columns])
    else:
        df = body
    return df.select(*landing_columns(df, ctx, sentinel, keep))
