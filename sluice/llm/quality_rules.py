"""Quality rules for documents, with thresholds learned for each language and source.

Everything here is DataFrame functions: the measures are array expressions on the text, and the
thresholds come from mergeable quantile sketches, so a group of any size is summarised where its
rows are and only sketches travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sluice.llm.frames import read_table

#: Measures per word or line, and the least spread that a group is taken to have.
MEASURES = {"symbol_share": 0.05, "capital_share": 0.05, "dup_line_share": 0.1, "repeat_share": 0.1, "word_length": 0.5}
#: A value this many spreads (quartile distances) above the upper quartile is out of bounds.
SPREADS = 3.0
#: A group of so many documents has as much say in its bounds as its whole language.
EVEN_GROUP = 100
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

_SPACES = " \t\n\x0b\f\r"


def count_repeated_words(words: str) -> Column:
    """Words inside a 3-word window that the array ``words`` has more than once, first ones included.

    Each window becomes a number: its hash above, its position in the low ``bits`` bits. Sorting
    brings equal windows together; the positions of those with an equal neighbour are kept.
    """
    bits = f"int(ceil(log2(size({words}) + 1)))"
    return F.expr(f"""
        if(size({words}) < 4, 0, transform(array(struct(sort_array(transform(
                slice({words}, 1, greatest(size({words}) - 2, 0)),
                (w, i) -> shiftleft(xxhash64(w, {words}[i + 1], {words}[i + 2]), {bits}) | i)) AS at, {bits} AS bits)),
            s -> size(transform(array(transform(filter(s.at, (x, i) ->
                    coalesce(shiftrightunsigned(x, s.bits) = shiftrightunsigned(get(s.at, i - 1), s.bits), false)
                    OR coalesce(shiftrightunsigned(x, s.bits) = shiftrightunsigned(get(s.at, i + 1), s.bits), false)),
                x -> x & (shiftleft(1L, s.bits) - 1))),
            p -> array_union(array_union(p, transform(p, x -> x + 1)), transform(p, x -> x + 2)))[0]))[0])""").cast("long")


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
            source_column: str = "source") -> DataFrame:
    """Counts of words, their characters, symbols, repeated lines and repeated words per document."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = docs.select(F.col(id_column).alias("doc_id"), F.col(lang_column).alias("lang"), F.col(source_column).alias("source"), text.alias("text"),
                        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(_SPACES)) != "")
    return words.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        count_repeated_words("words").alias("n_repeat_words"))


def _bounds(sketches: DataFrame) -> DataFrame:
    """Upper bound per measure from its sketch: upper quartile plus some spreads."""
    quantile = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
    return sketches.select(*[c for c in sketches.columns if c not in MEASURES], *[
        (quantile(m, 0.75) + SPREADS * F.greatest(quantile(m, 0.75) - quantile(m, 0.25), F.lit(least))).alias(m) for m, least in MEASURES.items()])


def judge(docs: DataFrame, **columns: str) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept).

    ``base_failed``: fewer than 50 words, or more than half of the words repeated. Of the others,
    a document is kept if no measure lies above the bound of its language and source. That bound lies
    between the group's own and the whole language's, the nearer to its own the more such documents
    the group has. Null texts count as empty; null
    languages and sources are groups of their own. Every input row gives one result row.
    """
    words = F.greatest("n_words", F.lit(1))
    counted = (measure(docs, **columns)
               .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
               .withColumns({"symbol_share": F.col("n_symbols") / words, "capital_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
                             "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
                             "repeat_share": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words}).checkpoint())
    by_source = counted.filter("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]).checkpoint()
    by_lang = _bounds(by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]))
    own, wide = _bounds(by_source).alias("own"), by_lang.alias("wide")
    bounds = own.join(wide, F.expr("own.lang <=> wide.lang")).select(
        F.col("own.lang").alias("of_lang"), F.col("own.source").alias("of_source"),
        *[((F.col("n") * F.col(f"own.{m}") + EVEN_GROUP * F.col(f"wide.{m}")) / (F.col("n") + EVEN_GROUP)).alias(f"most_{m}") for m in MEASURES])
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(m) <= F.col(f"most_{m}"))
    return counted.join(bounds, F.expr("lang <=> of_lang AND source <=> of_source"), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))


def judged_documents(spark, folder: str) -> DataFrame:
    """Quality verdicts for the whole ``documents`` table."""
    return judge(read_table(spark, folder, "documents"))
