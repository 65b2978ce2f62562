"""Renamed columns between two versions of a table, told from dropped and added ones by their values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_AGREEMENT = 0.9


def dominant_values(df: DataFrame, columns: list[str]) -> dict[str, int | None]:
    """The hash of the value (null included) that fills more than half of each column, or None.

    A frequency sketch names each column's likeliest value, which is certain to be the one that
    fills half of the column if there is one; a second pass counts it exactly.
    """
    hashed = df.select(*[F.xxhash64(F.col(f"`{c}`")).alias(f"h{i}") for i, c in enumerate(columns)])
    top = hashed.agg(*[F.expr(f"approx_top_k(h{i}, 1)").alias(f"t{i}") for i in range(len(columns))]).first()
    likely = [t[0]["item"] if t else None for t in top]
    counts = hashed.agg(F.count("*"), *[F.count_if(F.col(f"h{i}") == F.lit(v)) for i, v in enumerate(likely)]).first()
    return {c: v if 2 * n > counts[0] else None for c, v, n in zip(columns, likely, counts[1:])}


def renamed_columns(old: DataFrame, new: DataFrame, key: str, min_agreement: float = MIN_AGREEMENT) -> DataFrame:
    """(old_name, new_name, agreement) for every column of `old` that `new` lacks; the last two are null if it was dropped.

    A new column of the same type is the old one under another name if their values agree in at
    least `min_agreement` of the compared rows, matched by `key`, which identifies rows in both
    versions. Null agrees with null and NaN with NaN. A value that fills more than half of the
    old column says little, so its rows aren't compared. The column that agrees most wins, the
    first by name among equals. One join and one aggregate compare all pairs of columns.
    """
    known = lambda df: {c.lower() for c in df.columns}
    missing = [f for f in old.schema.fields if f.name.lower() not in known(new)]
    added = [f for f in new.schema.fields if f.name.lower() not in known(old)]
    schema = "old_name string, new_name string, agreement double"
    if not missing:
        return old.sparkSession.createDataFrame([], schema)
    common = dominant_values(old, [f.name for f in missing])
    left = old.select(F.col(f"`{key}`").alias("k"), *[F.col(f"`{f.name}`").alias(f"o{i}") for i, f in enumerate(missing)])
    right = new.select(F.col(f"`{key}`").alias("k"), *[F.col(f"`{f.name}`").alias(f"n{j}") for j, f in enumerate(added)])
    counts, rows = [], []
    for i, f in enumerate(missing):
        telling = F.lit(True) if common[f.name] is None else F.xxhash64(f"o{i}") != F.lit(common[f.name])
        counts.append(F.count_if(telling).alias(f"c{i}"))
        shares = []
        for j, g in enumerate(added):
            if g.dataType == f.dataType:
                counts.append(F.count_if(telling & F.col(f"o{i}").eqNullSafe(F.col(f"n{j}"))).alias(f"a{i}_{j}"))
                share = F.try_divide(F.col(f"a{i}_{j}"), F.col(f"c{i}"))
                shares.append(F.when(share >= min_agreement, F.struct((-share).alias("less"), F.lit(g.name).alias("name"))))
        best = F.array_min(F.array(*shares)) if shares else F.lit(None).cast("struct<less: double, name: string>")
        rows.append(F.struct(F.lit(f.name).alias("old_name"), best["name"].alias("new_name"), (-best["less"]).alias("agreement")))
    return left.join(right, "k").agg(*counts).select(F.inline(F.array(*rows)))
