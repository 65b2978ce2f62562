"""Operators on texts, compared with brute force, exact round trips or held-out labels.

All texts, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import decontamination, html_text, jaccard_join, mixing, quality_rules, repeated_passages, toxicity, url_filter, warc
from sluice.llm.components import _large_star, _small_star, connected_components
from sluice.llm.token_counts import apply_edits, count_text, count_tokens, edit, piece_counter

DOCS = "doc_id long, text string, lang string, source string, n_chars long, doc string, token string, `copy` int"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


@pytest.fixture(scope="module")
def texts():
    """Random texts, exact and near copies, a shared passage, and odd rows: null, blank, short and very long."""
    rng = random.Random(5)
    some = lambda n: [rng.choice("alpha beta gamma delta éta theta iota kappa Lambda mu nu xi rho sigma tau phi chi psi omega".split()) + str(rng.randrange(40)) for _ in range(n)]
    base, passage, rows = some(300), some(60), []
    for k in range(14):
        near = list(base)
        for _ in range(3 * k):
            near[rng.randrange(300)] = some(1)[0]
        rows.append(" ".join(near))
    rows += [rows[0], rows[0].upper(), None, "", " \n\t ", "one", "One", "one two three", " ".join(some(20_000))]
    rows += [" ".join(some(rng.randrange(30, 200)) + passage + some(40)) for _ in range(6)] + [" ".join(some(80)) for _ in range(8)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "en", "web" if k % 3 else None, len(t or ""), "x", "y", 1) for k, t in enumerate(texts)], DOCS).repartition(5)


def test_linked_groups_equal_brute_force(docs, texts):
    def shingles(text):
        w = words_of(text)
        return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_groups(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in range(len(texts))}
    kept = jaccard_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {k for k, g in enumerate(group) if k == g}


def test_links_are_planned_a_few_times_only(spark):
    leaves = lambda df: df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
    edges = spark.createDataFrame([(1, 2), (3, 2), (3, 4), (9, 8), (7, 9)], "a long, b long").checkpoint()
    assert leaves(_small_star(_large_star(edges))) <= 4
    assert sorted(map(tuple, connected_components(edges).collect())) == [(1, 1), (2, 1), (3, 1), (4, 1), (7, 7), (8, 7), (9, 7)]
    sets = spark.createDataFrame([], "name long, sets array<binary>").checkpoint()
    found = edges.join(edges.select(F.col("b").alias("a")), "a").join(edges.select("b"), "b").select("a", "b")
    assert leaves(jaccard_join._compare(found, sets, 75)) <= 6


def test_bitmaps_never_rule_out_similar_sets():
    random = np.random.default_rng(5)
    for size in (1, 2, 5, 40, 700, 5000):
        base = np.unique(random.integers(0, 2**64, size, dtype=np.uint64))
        for changed in range(0, size // 3 + 1, max(1, size // 30)):
            other = np.unique(np.r_[base[changed:], random.integers(0, 2**64, changed // 3, dtype=np.uint64)])
            a, b = ((np.array([len(x)]), np.array([jaccard_join.parity_bitmap(x)])) for x in (base, other))
            assert len(jaccard_join.may_link(a, b, 75)) or not jaccard_join.similar(base, other, 75)


def test_repeated_passages_equal_brute_force(docs, texts):
    seen, repeated, later = {}, {}, {}
    for k, t in enumerate(texts):
        w = words_of(t)
        for at in range(len(w) - 49):
            seen.setdefault(tuple(w[at:at + 50]), []).append((k, at))
    for places in seen.values():
        for n, (k, at) in enumerate(places if len(places) > 1 else []):
            repeated.setdefault(k, set()).update(range(at, at + 50))
            if n:
                later.setdefault(k, set()).update(range(at, at + 50))
    found = {}
    for r in repeated_passages.find_passages(docs).collect():
        found.setdefault(r.doc_id, set()).update(range(r.start_word, r.start_word + r.n_words))
    assert found == repeated
    left = {r.doc_id: words_of(r.text) for r in repeated_passages.remove_passages(docs).collect()}
    for k, t in enumerate(texts):
        rest = [w for at, w in enumerate(words_of(t)) if at not in later.get(k, ())]
        assert left.get(k, []) == rest


def test_repeated_rows_keep_their_text(spark):
    """A row that is there twice doesn't repeat itself, and each text under an id is cut for itself."""
    some = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    story, other, late = some("a", 120), some("b", 90), some("c", 30)
    rows = [(1, story), (1, story), (2, f"{late} {story}"), (2, f"{late} {story}"), (2, other), (3, story), (4, some("d", 70)), (4, some("e", 70))]
    left = repeated_passages.remove_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted((r.doc_id, r.text.strip()) for r in left.collect()) == sorted([
        (1, story), (1, story), (2, late), (2, late), (2, other), (4, some("d", 70)), (4, some("e", 70))])


def test_benchmark_items_are_found_with_edits_and_clean_texts_left(spark, docs, texts):
    item = "Which of the seven rivers named above reaches the northern sea first, and through which of its arms?"
    changed = item.replace("seven", "sevn").replace("sea", "seas")
    hosts = spark.createDataFrame([(100, f"Before. {item} After."), (101, f"x {changed.upper()} y"), (102, item[:50]), (103, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_items(docs.select("doc_id", "text").union(hosts), bench).collect()}
    assert found == {(100, 1, 0), (101, 1, 2)}
    assert decontamination.drop_contaminated(docs, bench).count() == docs.count()


def test_banded_alignment_equals_full_alignment():
    rng = random.Random(2)
    for _ in range(60):
        item = "".join(rng.choice("abc") for _ in range(12))
        text = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 30)))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item):
            new = [i + 1]
            for j, d in enumerate(text):
                new.append(min(row[j] + (c != d), row[j + 1] + 1, new[j] + 1))
            row = new
        assert decontamination.banded_alignment(item.encode(), text.encode(), -13, 30)[0] == min(row)


def test_quality_measures_equal_plain_python(docs, texts):
    for r in quality_rules.judge(docs).collect():
        text = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        covered = {k + j for k, t in enumerate(triples) if triples.count(t) > 1 for j in range(3)} if len(w) < 2000 else None
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)))
        if covered is not None:
            assert r.n_repeat_words == len(covered)
            assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))
        assert not (r.base_failed and r.kept)


def test_toxicity_scores_long_batches_in_small_parts(monkeypatch):
    held, features = [], toxicity.text_features
    monkeypatch.setattr(toxicity, "text_features", lambda data, offsets: held.append(len(data)) or features(data, offsets))
    chain = [toxicity.Link("toxic", np.arange(0, 1 << 20, 7), np.ones(149797), 0.0, np.zeros(0))]
    batch = pa.RecordBatch.from_arrays([pa.array(range(900)), pa.array(["some made up words " * 50] * 900)], ["doc", "text"])
    scored = list(toxicity._score(chain)(iter([batch])))
    assert max(held) <= 1 << 18 and sum(held) == 900 * 950
    assert pa.Table.from_batches(scored).column("doc_id").to_pylist() == list(range(900))


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(1)
    plain = [f"word{k}" .translate(str.maketrans("0123456789", "abcdefghij")) for k in range(300)]
    rude = ["grimble", "grimbling", "snarkle"]  # stand-ins for insults
    make = lambda bad: " ".join(rng.sample([*rng.choices(plain, k=60), *(rng.choices(rude, k=3) if bad else [])], 60 + 3 * bad))
    rows = [(k, make(k % 5 == 0), k % 5 == 0) for k in range(600)] + [(600, None, False), (601, "", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    labels = docs.filter("doc_id < 300").select("doc_id", F.lit(1).alias("quality"), F.col("bad").cast("int").alias("toxic"))
    verdict = {r.doc_id: r.toxic for r in toxicity.judge(docs, labels).collect()}
    assert len(verdict) == 602
    assert np.mean([verdict[k] == bad for k, _, bad in rows if k >= 300]) > 0.97
    nobody = toxicity.judge(docs, labels.limit(0))
    assert nobody.filter("toxic").count() == 0


def test_mixing_meets_weights_and_repeats_itself(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 7 == 0, "b").alias("source"), F.lit(1).alias("copy"))
    mixed = mixing.mix_sources(docs, {"a": 0.1, "b": 0.5, "none": 0.0})
    rows = mixed.groupBy("source").count().collect()
    shares = {r["source"]: r["count"] / 6000 for r in rows}
    assert shares["a"] == pytest.approx(0.1, abs=0.02) and shares["b"] == pytest.approx(0.5, abs=0.05) and shares[None] == pytest.approx(0.4, abs=0.03)
    assert mixed.columns == ["doc_id", "source", "copy", "copy_"]
    again = mixing.mix_sources(docs.repartition(7), {"a": 0.1, "b": 0.5, "none": 0.0})
    assert mixed.exceptAll(again).count() == 0
    assert mixing.mix_sources(docs.limit(0), {"a": 0.1}).count() == 0


def test_url_rules_and_list(spark):
    pages = spark.createDataFrame([(1, "http://Blog.Example.NET/en/1"), (2, "https://x.net/a"), (3, "https://x.org/fr/a"), (4, "http://www.a.com/p/?utm_source=x#t"),
                                   (5, "http://a.com/q"), (6, None), (7, "/relative"), (8, "http://example.com"), (9, "https://anet/x")], "page_id long, url string")
    listed = spark.createDataFrame([("https://a.com/p",), (None,), ("https://a.com/p",)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages, listed).collect()}
    assert got == {1: ("blog.example.net", "/en/1", "example.net/en/", "allow"), 2: ("x.net", "/a", "net/", "block"), 3: ("x.org", "/fr/a", "org/fr/", "allow"),
                   4: ("www.a.com", "/p/", None, "block"), 5: ("a.com", "/q", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
                   8: ("example.com", "", None, "allow"), 9: ("anet", "/x", None, "allow")}


def test_main_text_of_pages():
    story = "The river was high in the spring and the people of the town had to carry their goods over the hill to reach the market."
    page = f"""<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.</div>
        <article><h2>News &amp;\n more</h2><p>{story}<br>Yes.<p>Short.</p><aside>Other</aside><form><p>Name</p></form></article>
        <div id=comments><p>{story}</p></div><footer>&copy; me</footer><script>var x="<p>no</p>"</script></body>"""
    assert html_text.main_text(page) == f"News & more\n{story} Yes.\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""
    assert html_text.main_text("Just text") == "Just text"
    assert html_text.main_text(f"<div><a href=x>One</a> <a href=y>Two</a></div><div>{story}</div><div>End.</div>") == f"{story}\nEnd."


STORY = "The river was high in the spring and the people of the town had to carry their goods over the hill to reach the market."


def test_containers_around_the_main_text():
    for names in ("site has-sidebar", "post comments-open", "elementor-widget-container"):
        assert html_text.main_text(f'<div class="{names}"><p>{STORY}</p></div>') == STORY
    for names in ("site sidebar", "widget", "post comments"):
        for tag in ("article", "main"):
            assert html_text.main_text(f'<div class="{names}"><{tag}><p>{STORY}</p></{tag}></div><div>Foot</div>') == STORY
    for names in ("comments", "comment-list", "related-posts", "x cookie-notice"):
        assert html_text.main_text(f'<article>{STORY}</article><div class="{names}"><article>No. {STORY}</article></div>') == STORY
        assert html_text.main_text(f'<div>{STORY}</div><div class="{names}">No. {STORY}</div>') == STORY


def test_sections_of_a_page():
    more = STORY.replace("river", "lake")
    assert html_text.main_text(f"<article><p>{STORY}</p><article><p>Inset.</p></article><p>{more}</p></article><div>{STORY}</div>") == f"{STORY}\nInset.\n{more}"
    assert html_text.main_text(f"<main><article><p>{STORY}</p></article><p>{more}</p></main><div>Foot</div>") == f"{STORY}\n{more}"
    assert html_text.main_text(f"<div><p>{STORY}</p><p>{more}</p></div><div id=comments><article>No. {STORY}</article></div>") == f"{STORY}\n{more}"
    cards = "<article><a href=/x>Another story of the week</a></article>" * 3
    assert html_text.main_text(f"<div><p>{STORY}</p><p>{more}</p></div>{cards}") == f"{STORY}\n{more}"
    assert html_text.main_text(f"<div><p>{STORY}</p></div><article class=comment>{more} {more}</article>").startswith(STORY)


def test_hidden_elements_end():
    for hidden in ('<svg class="i" />', "<math/>", "<button>Share", "<select><option>One", "<svg><path/>", "<button><div>Menu</div></button>", "<svg><svg></svg><text>x</text></svg>"):
        assert html_text.main_text(f"<div>{hidden}<p>{STORY}</p></div>") == STORY
        assert html_text.main_text(f"<div>{hidden}<p>{STORY}</p><svg></svg><button>Send</button></div>") == STORY
    assert html_text.main_text(f"<p><svg/>{STORY}</p>") == STORY


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/\nb", "<p>é</p>" * 50), (2, None, None), (3, "http://c", ""), (4, "http://d", "<p>é</p>" * 50), (5, "http://e", "x" * 3_000_000)]
    folder = f"file://{scratch}/warc"
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(df, folder), folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        1: ("revisit", 4), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    for page_id, _, page in pages:
        payload = (page or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(payload), warc.digest(payload))
        assert bytes(rows[rows[page_id].refers_to or page_id].payload) == payload


RANKS = {bytes([b]): b for b in range(256)} | {b"he": 256, b" t": 257, b" the": 258, b"th": 259, b"the": 260}


def test_edited_counts_equal_full_counts(spark):
    count, rng = piece_counter(RANKS), random.Random(4)
    parts = ["a", "the", " the", " ", "  ", "\n", "\n\n ", "é", "9", "'s", "!!", "\t"]
    for _ in range(150):
        text = "".join(rng.choice(parts) for _ in range(rng.choice([0, 5, 900])))
        tree = count_text(text, count)
        for _ in range(3):
            start = rng.randrange(len(text) + 2)
            tree, text, _ = edit(tree, text, start, start + rng.choice([0, 1, 60]), "".join(rng.choice(parts) for _ in range(rng.choice([0, 2, 700]))), count)
            assert (tree.tokens[1], tree.chars[1]) == (count_text(text, count).tokens[1], len(text))
    docs = spark.createDataFrame([(1, "the end", [(0, 3, "a")]), (2, None, None), (3, "", [(0, 0, "the")])], "doc_id long, text string, edits array<struct<start:int,end:int,new:string>>")
    got = {r.doc_id: r.text for r in apply_edits(count_tokens(docs, RANKS), RANKS).collect()}
    assert got == {1: "a end", 2: "", 3: "the"}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert jaccard_join.link_groups(none).count() == repeated_passages.find_passages(none).count() == quality_rules.judge(none).count() == 0
    assert repeated_passages.remove_passages(none).columns == docs.columns


def test_earlier_links_know_nothing_of_held_out_labels():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 5000, 40)).astype(np.int32) for _ in range(600)]
    labels = rng.integers(0, 2, (600, 2))
    labels[:, 1] = labels[:, 0]  # random labels: honest earlier probabilities don't help the second link
    chain = toxicity.fit_chain(sets, labels, ["first", "second"])
    assert chain[1].earlier[0] < 1


def test_one_more_document_does_not_turn_a_quality_verdict(spark):
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz"
    text = lambda marks: " ".join("".join(rng.choices(letters, k=rng.randrange(3, 8))) + ("#" if k < marks else "") for k in range(80))
    wide, own, odd = [text(k % 3) for k in range(400)], [text(k % 4) for k in range(99)], text(70)
    verdicts = []
    for n in (98, 99):
        rows = [(k, t, "big") for k, t in enumerate(wide)] + [(1000 + k, t, "new") for k, t in enumerate(own[:n])] + [(9999, odd, "new")]
        docs = spark.createDataFrame([(k, t, "en", s) for k, t, s in rows], "doc_id long, text string, lang string, source string")
        verdicts.append({r.doc_id: r.kept for r in quality_rules.judge(docs).collect()})
    assert not verdicts[0][9999] and not verdicts[1][9999]
    assert {k: v for k, v in verdicts[1].items() if k in verdicts[0]} == verdicts[0]


def test_tokens_of_endless_white_space_and_clashing_names(spark):
    ranks = {bytes([b]): b for b in range(256)} | {b"  ": 256, b"ab": 257}
    docs = spark.createDataFrame([(1, " " * 1_000_001, 7), (2, "ab ab", 7)], "doc_id long, text string, n_tokens int")
    assert dict(count_tokens(docs, ranks).select("doc_id", "n_tokens").collect()) == {1: 500_001, 2: 3}


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")

    rng = random.Random(11)
    some = lambda n: " ".join(f"{rng.choice('ab cd ef gh'.split())}{rng.randrange(90)}" for _ in range(n))
    clean = [some(120) for _ in range(40)]
    question = some(60)
    rows = [*enumerate(clean), (40, clean[0]), (41, some(30) + " " + question), (42, None), (43, ""), (None, some(60)), (44, clean[3] + " x")]
    spark.createDataFrame([(k, t, "en", "src0", len(t or "")) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    left = {r.doc_id for r in docs.collect()}
    assert set(range(40)) <= left and not {40, 41, 44} & left


def test_repetitive_texts_are_searched_in_bounded_time():
    items = decontamination.Items([1, 2], ["0 " * 300, "0 1 " * 60 + "and the end of it"])
    text = ("0 " * 500_000 + "0 1 " * 60 + "and  the end of it").encode()
    started = time.monotonic()
    found = decontamination.search_slice(items, np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert time.monotonic() - started < 30
    spans = [f for f in found if f[1] == 0]
    assert spans[0][2] == 0 and all(b[2] <= a[3] for a, b in zip(spans, spans[1:])) and spans[-1][3] >= 999_000  # no gaps
    start, end, edits = [f[2:] for f in found if f[1] == 1][-1]  # a repetitive item also matches a little beside its place
    assert abs(start - 1_000_000) <= 2 * items.edits[1] and end > 1_000_200 and edits <= items.edits[1]


@pytest.mark.parametrize("part", ["<a ", "text <b more ", "<a t=\"x' ", "<! ", "<script ", "a < b "])
def test_unclosed_tags_take_linear_time(part):
    started = time.monotonic()
    html_text.main_text("<p>" + part * (1_000_000 // len(part)))
    assert time.monotonic() - started < 10


def test_main_text_in_any_language_with_its_links_and_headline():
    chinese = "这是一个没有停用词的网页。" * 20
    assert html_text.main_text(f"<div>{chinese}</div><div><a href=x>首页</a></div>") == chinese
    story = "This is the text of an article that was made up for the test, and it has all of the small words that tell it from a menu."
    page = f"""<nav><a>Home</a></nav><article><header><h1>Head</h1><p>By a writer</p></header><p>{story}</p><p><a href=x>The report</a></p>
        <ul><li><a>One</a></li></ul><div class=share><a>Share</a></div></article><div><a>Other</a></div>"""
    assert html_text.main_text(page) == f"Head\n{story}\nThe report\nOne"


def test_pages_without_an_id_are_archived(spark, scratch):
    rows = [(None, None, "a"), (7, None, "a"), (None, "http://b", "b"), (8, None, "c"), (8, None, "c")]
    folder, df = f"file://{scratch}/warc", spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted(((r.page_id, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in
                    warc.read_archives(warc.write_archives(df, folder), folder).collect()), key=str)
    assert found == [(7, "response", None, b"a"), (8, "response", None, b"c"), (8, "response", None, b"c"),
                     (None, "response", None, b"b"), (None, "revisit", 7, None)]
    assert warc.read_archives(warc.write_archives(df.limit(0), f"{folder}-none"), f"{folder}-none").count() == 0
