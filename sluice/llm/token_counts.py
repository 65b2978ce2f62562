"""Token counts that follow edits without encoding whole documents again.

A byte-pair tokenizer first cuts a text into pieces and then encodes each piece alone, so the
count of a document is a sum over its pieces. Here the pieces are the leaves of a segment tree
(64 to a leaf) whose nodes hold characters and tokens. An edit re-encodes from the leaf before it
until the cuts fall on an old leaf border again, and then updates the sums above the changed leaves.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F

#: How byte-level BPE vocabularies of this family cut a text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_PIECES = 64
CACHED_PIECES = 500_000

_pieces = regex.compile(PATTERN)


def piece_counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    """Tokens in one piece, remembered for the pieces seen so far (a bounded number)."""
    # Pieces are cut already, so the encoder takes each as a whole; its own cutting fails on endless white space.
    encoding = tiktoken.Encoding("counts", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    class Known(dict):
        def __missing__(self, piece: str) -> int:
            n = 1 if piece.encode() in ranks else len(encoding.encode_ordinary(piece))
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = n
            return n

    return Known().__getitem__


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Vocabulary of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


class SegmentTree:
    """Characters and tokens per leaf, with their sums in every node above (node k has 2k and 2k + 1)."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens, self.size = chars, tokens, len(chars) // 2

    @classmethod
    def build(cls, leaf_chars: list[int], leaf_tokens: list[int]) -> SegmentTree:
        size = 1 << max(0, len(leaf_chars) - 1).bit_length()
        tree = cls(np.zeros(2 * size, np.int64), np.zeros(2 * size, np.int64))
        tree.chars[size:size + len(leaf_chars)] = leaf_chars
        tree.tokens[size:size + len(leaf_tokens)] = leaf_tokens
        while size > 1:
            size //= 2
            for sums in (tree.chars, tree.tokens):
                sums[size:2 * size] = sums[2 * size:4 * size:2] + sums[2 * size + 1:4 * size:2]
        return tree

    def find(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character."""
        node, begin = 1, 0
        while node < self.size:
            node *= 2
            if begin + self.chars[node] <= char:
                begin += int(self.chars[node])
                node += 1
        return node - self.size, begin

    def replace(self, first: int, last: int, chars: list[int], tokens: list[int]) -> None:
        """Give leaves first..last new values and update the sums of their ancestors only."""
        low, high = first + self.size, last + self.size
        self.chars[low:high + 1], self.tokens[low:high + 1] = chars, tokens
        while low > 1:
            low, high = low // 2, high // 2
            for sums in (self.chars, self.tokens):
                sums[low:high + 1] = sums[2 * low:2 * high + 2:2] + sums[2 * low + 1:2 * high + 2:2]


def _leaves(pieces: list[str], count: Callable[[str], int], per_leaf: int = LEAF_PIECES) -> tuple[list[int], list[int]]:
    sizes, tokens = list(map(len, pieces)), list(map(count, pieces))
    cuts = range(0, len(pieces), per_leaf)
    return [sum(sizes[k:k + per_leaf]) for k in cuts], [sum(tokens[k:k + per_leaf]) for k in cuts]


def count_text(text: str, count: Callable[[str], int]) -> SegmentTree:
    return SegmentTree.build(*_leaves(_pieces.findall(text), count))


def edit(tree: SegmentTree, text: str, start: int, end: int, new: str, count: Callable[[str], int]) -> tuple[SegmentTree, str, int]:
    """(tree, text, characters encoded again) after ``text[start:end]`` has become ``new``."""
    start = min(max(0, start), len(text))
    end = min(max(start, end), len(text))
    after = text[:start] + new + text[end:]
    if not text:
        return count_text(after, count), after, len(after)
    first, begin = tree.find(min(start, len(text) - 1))
    # A cut may look ahead over white space, so something else must stand between it and the edit.
    while first and not text[begin:start].strip():
        first -= 1
        begin -= int(tree.chars[tree.size + first])
    last, border = tree.find(min(end, len(text) - 1))
    border += int(tree.chars[tree.size + last])
    shift, pieces, at = len(after) - len(text), [], begin
    for m in _pieces.finditer(after, begin):
        while at > border + shift and border < len(text):
            last += 1
            border += int(tree.chars[tree.size + last])
        if at == border + shift and border >= end:
            break
        pieces.append(m[0])
        at = m.end()
    else:
        while border < len(text):
            last += 1
            border += int(tree.chars[tree.size + last])
    leaves = last - first + 1
    per_leaf = max(1, -(-len(pieces) // leaves))
    chars, tokens = _leaves(pieces, count, per_leaf)
    if per_leaf > 4 * LEAF_PIECES:  # a long insertion: new leaves, without encoding the rest again
        old = lambda sums, to: sums[tree.size:tree.size + to].tolist()
        more_chars, more_tokens = _leaves(pieces, count)
        return SegmentTree.build(old(tree.chars, first) + more_chars + old(tree.chars, tree.size)[last + 1:],
                                 old(tree.tokens, first) + more_tokens + old(tree.tokens, tree.size)[last + 1:]), after, at - begin
    pad = [0] * (leaves - len(chars))
    tree.replace(first, last, chars + pad, tokens + pad)
    return tree, after, at - begin


def _build(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = piece_counter(ranks)
        for batch in batches:
            trees = [count_text(t.as_py() or "", count) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([int(t.tokens[1]) for t in trees], pa.int64()),
                 *(pa.array([getattr(t, c) for t in trees], pa.list_(pa.int64())) for c in ("chars", "tokens"))],
                [*batch.schema.names, "n_tokens", "tree_chars", "tree_tokens"])
    return run


def _update(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = piece_counter(ranks)
        for batch in batches:
            out = []
            for doc, text, edits, chars, tokens in zip(*(batch.column(c) for c in ("doc_id", "text", "edits", "tree_chars", "tree_tokens"))):
                text, again = text.as_py() or "", 0
                tree = SegmentTree(chars.values.to_numpy().copy(), tokens.values.to_numpy().copy())
                before = int(tree.tokens[1])
                for e in edits.as_py() or []:
                    tree, text, n = edit(tree, text, e["start"], e["end"], e["new"] or "", count)
                    again += n
                out.append((doc.as_py(), before, int(tree.tokens[1]), len(text), again, text, tree.chars, tree.tokens))
            kinds = [batch.schema.field("doc_id").type, *[pa.int64()] * 4, pa.string(), *[pa.list_(pa.int64())] * 2]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)],
                                             ["doc_id", "tokens_before", "n_tokens", "n_chars", "chars_encoded", "text", "tree_chars", "tree_tokens"])
    return run


def count_tokens(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` (with a string column ``text``) and its ``n_tokens``, ``tree_chars`` and ``tree_tokens``.

    Null and empty texts have no tokens. Special tokens count as ordinary text. Texts of any length
    are counted whole. Columns that already have one of the new names are replaced.
    """
    docs = docs.drop("n_tokens", "tree_chars", "tree_tokens")
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_build(ranks), f"{kind}, n_tokens long, tree_chars array<long>, tree_tokens array<long>")


def apply_edits(counted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The counted documents after their ``edits``, with counts and trees brought up to date.

    ``edits`` is an array of (start, end, new), applied in order; each refers to the text that the
    one before has left, and places outside it are moved to its ends. Null means no edit.
    ``chars_encoded`` tells how much text had to be encoded again.
    """
    rows = counted.select("doc_id", F.col("text"), "edits", "tree_chars", "tree_tokens")
    return rows.mapInArrow(_update(ranks), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens_before long, n_tokens long, n_chars long, "
                           "chars_encoded long, text string, tree_chars array<long>, tree_tokens array<long>")
