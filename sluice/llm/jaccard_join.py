"""Similarity join of documents on their word shingles, filtered under several token orders.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least
the threshold. If they do, then under *any* global order of the shingles their prefixes (the
first ``n - ceil(t * n) + 1`` shingles) share one. The join therefore looks for pairs that share
prefix shingles in the rarest-first order and drops those whose prefixes are disjoint in the
ascending or the descending hash order before it compares whole sets.

Steps, each a distributed job over all documents:

1. Every document's shingles go, as 32-bit codes in hash buckets, to the tasks that count them.
   A document can link only if at least ``t`` of its shingles occur in other documents.
2. Documents with equal sets form one class; each class is represented once.
3. Representatives that share their smallest shingle under one of several hash orders are
   compared with one leader per shingle. This joins large groups of copies with few comparisons.
4. Pairs of groups that still share a rarest-first prefix shingle are compared member by member,
   in chunks, so that no link is lost and no group is expanded into rows of pairs. Single sets
   also carry a parity bitmap: sets whose bitmaps differ in too many bits can't be similar, so the
   many variants of one text that are not quite similar make no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sluice.llm.components import connected_components
from sluice.llm.frames import match_ids, partitions, read_table
from sluice.llm.words import find_words, mix, shingle_sets, text_slices

THRESHOLD_PERCENT = 75
LEADER_ORDERS = 4
CHUNK = 64
BITMAP_LONGS = 8

_SEEDS = [np.uint64(0xA0761D6478BD642F * (2 * k + 1) % 2**64) for k in range(LEADER_ORDERS)]


def allowed_misses(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of a set's ``n`` shingles a linked set may lack."""
    return n - -(-n * percent // 100)


def _codes_by_bucket(buckets: int):
    """Rows of 32-bit shingle codes per hash bucket, and one row per slice with its own counts.

    A shingle that several documents of a slice have counts as shared at once and is sent only
    once, without an owner, so a shingle of very many documents stays small in its bucket.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for at, data, offsets in text_slices(batch.column(1)):
                sets = shingle_sets(find_words(data, offsets))
                sizes = np.array([len(s) for s in sets], np.int64)
                own = ids[at:at + len(sets)]
                hashes, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(hashes)
                hashes, row = hashes[order], row[order]
                same = hashes[1:] == hashes[:-1]
                several = np.r_[same, False] | np.r_[False, same]
                here = np.bincount(row[several], minlength=len(sets)).astype(np.int64)
                out = [(turn % buckets, own.tobytes(), sizes.tobytes(), here.tobytes(), None, None, None, None)]
                turn += 1
                common = np.unique(hashes[several])
                hashes, row = hashes[~several], row[~several]
                # The hashes are sorted, so their top bits give each bucket one run.
                edges = (np.arange(1, buckets, dtype=object) * 2**64 // buckets).astype(np.uint64)
                cut, free = np.searchsorted(hashes, edges), np.searchsorted(common, edges)
                for k, (f, t, g, u) in enumerate(zip(np.r_[0, cut], np.r_[cut, len(hashes)], np.r_[0, free], np.r_[free, len(common)])):
                    if t > f or u > g:
                        by_row = np.argsort(row[f:t], kind="stable")
                        rows, lengths = np.unique(row[f:t], return_counts=True)
                        out.append((k, None, None, None, own[rows].tobytes(), lengths.astype(np.int32).tobytes(),
                                    hashes[f:t][by_row].astype(np.uint32).tobytes(), common[g:u].astype(np.uint32).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if k else pa.int32()) for k, c in enumerate(zip(*out))],
                    ["bucket", "docs", "sizes", "here", "owners", "lengths", "codes", "common"])
    return run


def _shared_in_bucket(buckets: int):
    """Set sizes, and how many of each document's codes others have, packed by hash of the document."""
    def run(group: pa.Table) -> pa.Table:
        docs, sizes, shared = _count_shared(group)
        target = (mix(docs.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        cut = np.searchsorted(target[order], np.arange(buckets + 1))
        packed = [[x[order[f:t]].tobytes() for f, t in zip(cut, cut[1:]) if t > f] for x in (docs, sizes, shared)]
        return pa.table([pa.array(np.flatnonzero(np.diff(cut)), pa.int32()), *(pa.array(x, pa.binary()) for x in packed)],
                        names=["target", "docs", "sizes", "shared"])
    return run


def _sum_per_document(group: pa.Table) -> pa.Table:
    docs, sizes, shared = (np.frombuffer(b"".join(group.column(c).to_pylist()), np.int64) for c in ("docs", "sizes", "shared"))
    doc, at = np.unique(docs, return_inverse=True)
    n, common = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
    np.add.at(n, at, sizes)
    np.add.at(common, at, shared)
    return pa.table({"doc": doc, "n": n, "shared": common})


def _count_shared(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    def joined(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(x for x in group.column(name).to_pylist() if x), kind)

    docs, sizes, here, owners = (joined(c, np.int64) for c in ("docs", "sizes", "here", "owners"))
    owned, shared = joined("codes", np.uint32), np.zeros(0, np.int64)
    if len(owned):
        codes = np.r_[owned, joined("common", np.uint32)]
        order = np.argsort(codes)
        same = codes[order][1:] == codes[order][:-1]
        repeated = np.zeros(len(codes), np.int64)
        repeated[order] = np.r_[same, False] | np.r_[False, same]
        lengths = joined("lengths", np.int32).astype(np.int64)
        shared = np.add.reduceat(repeated[:len(owned)], np.cumsum(lengths) - lengths)
        owners, shared = owners[shared > 0], shared[shared > 0]
    return np.r_[docs, owners], np.r_[sizes, np.zeros(len(owners), np.int64)], np.r_[here, shared]


def parity_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Longs whose bit ``i`` tells whether an odd number of the set's hashes fall on ``i``.

    Two bitmaps differ in at most as many bits as there are shingles that only one set has.
    """
    bits = 64 * BITMAP_LONGS
    odd = np.bincount((tokens % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's whole shingle set, a fingerprint of it and its smallest shingle per order."""
    for batch in batches:
        for at, data, offsets in text_slices(batch.column(1)):
            sets = shingle_sets(find_words(data, offsets))
            prints = [int(mix(s + _SEEDS[0]).sum(dtype=np.uint64)) for s in sets]
            again = [int(mix(s + _SEEDS[1]).sum(dtype=np.uint64)) for s in sets]
            least = [[int(mix(s ^ seed).min().astype(np.int64)) for seed in _SEEDS] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(sets)).cast(pa.int64()), pa.array(map(len, sets), pa.int64()),
                 pa.array([f"{a:016x}{b:016x}" for a, b in zip(prints, again)]), pa.array(least, pa.list_(pa.int64())),
                 pa.array([parity_bitmap(s) for s in sets], pa.list_(pa.int64())), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["doc", "n", "print", "least", "bitmap", "tokens"])


def may_link(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """Index pairs of the sets of two sides whose (sizes, bitmaps) allow the similarity."""
    # Signed numbers would have the bits of their absolute values counted.
    differing = np.bitwise_count((a[1][:, None] ^ b[1][None]).view(np.uint64)).sum(axis=2, dtype=np.int64)
    both = a[0][:, None] + b[0][None]
    return np.argwhere((100 + percent) * (both - differing) >= 2 * percent * both)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the similarity; prefixes under two orders are tried first."""
    small, large = sorted((len(a), len(b)))
    if not small or 100 * small < percent * large:
        return False
    p, q = (int(allowed_misses(len(x), percent)) + 1 for x in (a, b))
    for x, y in ((a[:p], b[:q]), (a[-p:], b[-q:])):
        if not np.isin(x, y, assume_unique=True).any():
            return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _linked(percent: int):
    """(a, b) for every b of a row of which a member is similar to a member of a."""
    def sets(side: pa.Scalar) -> list[np.ndarray]:
        return [np.frombuffer(m.as_buffer(), np.uint64) for m in side.values]

    def bitmaps(of: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.array([len(x) for x in of]), np.array([parity_bitmap(x) for x in of])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, left, others in zip(batch.column("a").to_pylist(), batch.column("sets"), batch.column("others")):
                left = sets(left)
                maps = bitmaps(left)
                for other in others.values:
                    right = sets(other["sets"])
                    if any(similar(left[i], right[j], percent) for i, j in may_link(maps, bitmaps(right), percent)):
                        found.append((a, other["b"].as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])
    return run


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that have similar members, given the packed ``sets`` of each name in chunks.

    The partners of one ``a`` are compared in groups, so its sets travel once for each group.
    The pairs are needed four times here; without the checkpoint the driver would plan their search as often.
    """
    pairs = pairs.checkpoint()
    groups = pairs.groupBy("a").agg(F.ceil(F.count("*") / CHUNK).alias("groups"))
    dealt = pairs.join(groups, "a").select("a", "b", F.expr("pmod(xxhash64(b), groups)").alias("group"))
    others = (dealt.join(sets.select(F.col("name").alias("b"), F.col("sets").alias("other")), "b")
              .groupBy("a", "group").agg(F.collect_list(F.struct("b", F.col("other").alias("sets"))).alias("others")))
    own = dealt.select("a", "group").distinct().join(sets.select(F.col("name").alias("a"), "sets"), "a")
    # Both sides are dealt by (a, group), so the partners' sets move only once.
    return others.join(own.repartition("a", "group"), ["a", "group"]).select("a", "sets", "others").mapInArrow(
        _linked(percent), "a long, b long")


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, tokens) with the packed shingle hashes as an array."""
    for batch in batches:
        sets = [np.frombuffer(t.as_buffer(), np.int64) for t in batch.column("tokens")]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sets, pa.list_(pa.int64()))], ["doc", "tokens"])


def link_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): each document's set size and group of linked documents.

    The group is the smallest id reachable over links. Documents without words (null, empty or
    blank text) have size 0 and stay alone. Rows that repeat an id are one document: their sizes
    add up and it is returned once; rows without an id are left out. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text")).filter("doc is not null")
    buckets = partitions(docs)
    counted = (texts.mapInArrow(_codes_by_bucket(buckets), "bucket int, docs binary, sizes binary, here binary, owners binary, lengths binary, codes binary, common binary")
               .groupBy("bucket").applyInArrow(_shared_in_bucket(buckets), "target int, docs binary, sizes binary, shared binary")
               .groupBy("target").applyInArrow(_sum_per_document, "doc long, n long, shared long").checkpoint())
    likely = counted.filter((F.col("n") > 0) & (100 * F.col("shared") >= percent * F.col("n"))).select("doc")
    sets = (match_ids(texts, "doc", likely, likely.count())
            .mapInArrow(_sets, "doc long, n long, print string, least array<long>, bitmap array<long>, tokens binary").checkpoint())

    classes = sets.groupBy("n", "print").agg(F.min("doc").alias("head")).checkpoint()
    members = sets.select("doc", "n", "print").join(classes, ["n", "print"]).select("doc", "head")
    heads = match_ids(sets, "doc", classes.select("head").distinct(), classes.count())

    by_leader = _leader_links(heads, percent)
    first = connected_components(by_leader)
    grouped = heads.select("doc", "n", "bitmap").join(first.withColumnRenamed("node", "doc"), "doc", "left").select(
        "doc", "n", "bitmap", F.coalesce("component", "doc").alias("component")).checkpoint()
    rest = _links_between_groups(heads, grouped, percent)

    links = by_leader.union(rest).union(members.select(F.col("doc").alias("a"), F.col("head").alias("b")))
    groups = connected_components(links)
    return counted.join(groups, counted["doc"] == groups["node"], "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def _leader_links(heads: DataFrame, percent: int) -> DataFrame:
    """Links between a set and the smallest id among those with the same least shingle of an order."""
    keys = heads.select("doc", "n", F.posexplode("least").alias("order", "key"))
    leaders = keys.groupBy("order", "key").agg(F.min(F.struct("doc", "n")).alias("leader"), F.count("*").alias("of")).filter("of > 1")
    pairs = (keys.join(leaders, ["order", "key"]).filter("doc != leader.doc")
             .filter(f"100 * least(n, leader.n) >= {percent} * greatest(n, leader.n)")
             .select(F.col("leader.doc").alias("a"), F.col("doc").alias("b")).distinct())
    return _compare(pairs, heads.select(F.col("doc").alias("name"), F.array("tokens").alias("sets")), percent).checkpoint()


def _links_between_groups(heads: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """Links between different groups, found over shared shingles of their rarest-first prefixes."""
    tokens = heads.select("doc", "tokens").mapInArrow(_tokens, "doc long, tokens array<long>")
    with_group = tokens.join(grouped.select("doc", "component"), "doc").select("component", F.explode("tokens").alias("token"))
    spread = with_group.groupBy("token").agg(F.count("*").cast("int").alias("docs"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    spread = spread.filter("docs > 1").select("token", "docs", (F.col("lo") != F.col("hi")).alias("open"))
    # A set's shingles that no other set has come first in its order and take up part of its prefix.
    prefix = (tokens.select("doc", F.explode("tokens").alias("token")).join(spread, "token")
              .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("docs", "token", "open"))).alias("own"))
              .join(grouped.drop("bitmap"), "doc").withColumn("room", F.expr(f"int(size(own) - ceil(n * {percent} / 100) + 1)")).filter("room > 0")
              .withColumn("own", F.expr("slice(own, 1, greatest(room, 0))")))
    groups = grouped.groupBy("component").agg(F.count("*").alias("members"), F.min("n").alias("least_n"), F.max("n").alias("most_n"),
                                              F.ceil(F.count("*") / CHUNK).alias("parts"),
                                              *[F.min(F.col("bitmap")[k]).alias(f"bits_{k}") for k in range(BITMAP_LONGS)])
    # Two single sets that also share one of the three shingles before this one meet there already.
    rows = (prefix.select("component", "own", F.posexplode("own").alias("at", "x")).filter("x.open")
            .select("component", F.col("x.token").alias("token"),
                    F.expr("transform(slice(own, greatest(at - 2, 1), least(at, 3)), y -> y.token)").alias("before"))
            .groupBy("token", "component").agg(F.first("before").alias("before")).join(groups, "component"))
    # Only single sets use their bitmaps: their common shingles are at most (n + n - differing bits) / 2.
    differing = " + ".join(f"bit_count(a.bits_{k} ^ b.bits_{k})" for k in range(BITMAP_LONGS))
    a, b = rows.alias("a"), rows.alias("b")
    pairs = a.join(b, F.expr(f"""a.token = b.token AND a.component < b.component
            AND 100 * a.most_n >= {percent} * b.least_n AND 100 * b.most_n >= {percent} * a.least_n
            AND (a.members > 1 OR b.members > 1
                 OR {100 + percent} * (a.most_n + b.most_n - ({differing})) >= {2 * percent} * (a.most_n + b.most_n)
                    AND NOT arrays_overlap(a.before, b.before))""")).select(
        F.when(F.expr("a.members < b.members"), F.struct(F.col("b.component").alias("a"), F.col("a.component").alias("b")))
        .otherwise(F.struct(F.col("a.component").alias("a"), F.col("b.component").alias("b"))).alias("pair")).select("pair.*").distinct()
    chunks = (heads.select("doc", "tokens").join(grouped.select("doc", "component"), "doc").join(groups.select("component", "parts"), "component")
              .groupBy(F.col("component").alias("name"), F.expr("pmod(xxhash64(doc), parts)").alias("part")).agg(F.collect_list("tokens").alias("sets")))
    return _compare(pairs, chunks, percent)


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that link, directly or over others, to one with a smaller id.

    Documents without words or without an id stay, as do repeated rows of a kept id.
    """
    groups = link_groups(docs, id_column, text_column)
    later = groups.filter("component_id != doc_id").select("doc_id").checkpoint()
    return match_ids(docs, id_column, later, later.count(), "left_anti")


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole ``documents`` table."""
    return link_groups(read_table(spark, folder, "documents"))
