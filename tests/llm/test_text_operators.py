"""The text operators against brute force, round trips and held-out rows. All
texts, addresses and numbers below are made up for the tests."""

import itertools
import math
import os
import time
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

import corpus_pipeline
from tallyframe.llm import pii, pii_patterns, quality_rules
from tallyframe.llm.char_tagger import CharTagger
from tallyframe.operators.components import connected_components
from tallyframe.llm.elias_fano import EliasFano
from tallyframe.llm.html_text import extract_main_text, main_text
from tallyframe.llm.language_id import fit_language_model, identify_language
from tallyframe.llm.ngram_model import fit_ngram_model, score_text
from tallyframe.llm.packing import first_fit_decreasing, pack_documents
from tallyframe.llm.piece_lattice import SPACE, PieceLattice, TextSegmenter, segmentation_digest
from tallyframe.llm.piecewise_hash import fingerprint_likeness, piecewise_fingerprint
from tallyframe.llm.pii import find_personal_data, fit_tagger, labelled_windows, mask_personal_data
from tallyframe.llm.quality_classifier import FEATURES, fit_positive_unlabelled, fit_quality_model, quality_score
from tallyframe.llm.simhash import fingerprint_links, fingerprint_words, simhash_groups
from tallyframe.session import BATCH_ROWS, in_small_batches

DOCS = "doc_id long, text string, lang string, fingerprint string, node int"
PLAIN = "the old house by the river was sold to a young family from the north last spring and they moved in at once "


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, repeated and long texts, with columns named like the operators' own."""
    texts = [None, "", " \n\t", PLAIN, PLAIN, PLAIN.replace("river", "lake"), "x" * 50_000, PLAIN * 300, "mail a.b@mail.example.com or +1 (555) 555-0199", "12 34", "é 日本 😀"]
    rows = [(i, t, None if i == 5 else "en", "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS).repartition(3)


def test_components_of_random_links(spark):
    rng = np.random.default_rng(1)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 60, (45, 2))] + [(100, 101), (101, 102), (102, 103), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = {n: n for link in links if None not in link for n in link}
    for _ in root:
        for a, b in links:
            if a is not None:
                root[a] = root[b] = min(root[a], root[b])
    assert got == {n: root[n] for a, b in links if a is not None and a != b for n in (a, b)}


@pytest.mark.parametrize("distance", [1, 3, 4, 7])
def test_fingerprint_links_are_complete_and_single(spark, distance):
    rng = np.random.default_rng(distance)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    near = [int(b) ^ sum(1 << int(i) for i in rng.choice(64, k, replace=False)) for b in base for k in range(distance + 2)]
    values = sorted({v - 2**64 if v >> 63 else v for v in near})
    got = [tuple(r) for r in fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance).collect()]
    want = {(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
    assert len(got) == len(set(got)) and set(got) == want


def test_fingerprint_is_a_majority_of_shingle_hashes():
    words = PLAIN.encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    assert fingerprint_words(words, 4) == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_only_common_fingerprints_are_broadcast(spark):
    docs = spark.createDataFrame([(i, f"text {i % 3}") for i in range(9)], "doc_id long, text string")
    plan = simhash_groups(docs, 4, 4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("SortMergeJoin") == 1


def test_filed_fingerprints_are_not_broadcast(spark):
    # Every fingerprint is filed 64 times, which Spark's estimate of the table's size leaves out.
    links = fingerprint_links(spark.createDataFrame([(1,), (3,)], "fingerprint long"), 4)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("common_part", [10_000, 4])
def test_common_and_rare_fingerprints_find_their_group(spark, odd_docs, monkeypatch, common_part):
    # With 4, only the three texts without words are common among the twelve.
    monkeypatch.setattr("tallyframe.llm.simhash.COMMON_PART", common_part)
    rows = simhash_groups(odd_docs, 4, 4).collect()
    got = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 12 and got[0] == got[1] == got[2] == 0 and got[4] == got[3] == 3 and got[6] == 6


@pytest.mark.parametrize("stored", [True, False])
def test_stages_tell_rows_with_repeated_and_null_ids_apart(spark, tmp_path, stored):
    rng = np.random.default_rng(7)
    one, two, three, four = (" ".join("".join(map(chr, rng.integers(97, 123, 5))) for _ in range(30)) for _ in range(4))
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (2, three), (2, four), (None, "short"), (2, "brief")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))
    if stored:
        docs.repartition(3).write.parquet(str(tmp_path / "documents"))
        docs = spark.read.parquet(str(tmp_path / "documents"))
    kept = lambda stage: Counter((r.doc_id, r.text) for r in stage(spark, docs, "").select(docs.columns).collect())
    assert kept(corpus_pipeline.keep_well_formed) == Counter(rows[:7])
    assert kept(corpus_pipeline.keep_one_copy) == Counter([rows[0], rows[3], *rows[5:]])


@F.pandas_udf(LongType())
def rows_at_once(values: pd.Series) -> pd.Series:
    return pd.Series([len(values)] * len(values))


@pytest.mark.parametrize("stage", ["keep_good", "mask_personal", "pack"])
def test_stages_read_few_texts_at_a_time(spark, tmp_path, stage):
    docs = spark.range(2500).select(F.col("id").alias("doc_id"), F.concat(F.lit(PLAIN), "id").alias("text"), F.lit(1).alias("n_chars")).coalesce(1)
    spark.range(2000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    before = spark.conf.get(BATCH_ROWS)
    found = getattr(corpus_pipeline, stage)(spark, docs, str(tmp_path))
    assert found.count() == 2500 and found.coalesce(1).select(F.max(rows_at_once("doc_id"))).first()[0] <= 1000
    assert spark.conf.get(BATCH_ROWS) == before and not spark.catalog.listTables("global_temp")


def test_lower_batch_sizes_are_kept(spark):
    few = in_small_batches(spark.range(50).coalesce(1), 20)
    assert {r[0] for r in in_small_batches(few).select(rows_at_once("id")).collect()} == {20, 10}


def test_elias_fano_round_trip_and_search():
    rng = np.random.default_rng(0)
    for size, top in ((0, 1), (1, 2**62), (900, 50), (900, 2**40)):
        values = np.sort(rng.integers(0, top, size)).astype(np.uint64)
        coded = EliasFano.encode(values)
        wanted = np.concatenate((values, values + np.uint64(1), np.array([0, top, 2 * top], np.uint64)))
        assert (coded.values() == values).all() and (coded.successor(wanted) == np.searchsorted(values, wanted)).all()
        assert not size or (coded[np.arange(size)] == values).all()


def test_language_model_matches_exact_counts(spark, odd_docs):
    model = fit_ngram_model(odd_docs, part_tokens=3000)
    assert len(model.word_starts) > 2
    words = [[*(r.text or "").encode().lower().split(), b"\n"] for r in odd_docs.collect()]
    single, pairs = Counter(w for own in words for w in own), Counter(p for own in words for p in zip([own[-1], *own], own))
    total, share = sum(single.values()), lambda w: (single[w] + 0.5) / (sum(single.values()) + 0.5 * (len(single) + 1))
    texts = spark.createDataFrame([(PLAIN + "unseen words",), (None,)], "text string")
    plain, empty = [r[0] for r in texts.select(score_text(F.col("text"), model)).collect()]
    own = [*(PLAIN + "unseen words").encode().split(), b"\n"]
    assert (model.tokens, model.words) == (total, len(single))
    assert (plain.n_tokens, plain.n_known, empty.n_tokens) == (len(own), len(own) - 2, 1)
    assert math.isclose(plain.base_score, sum(math.log10(share(w)) for w in own), rel_tol=1e-9)
    mixed = [(pairs[a, b] + model.strength * share(b)) / (single[a] + model.strength) for a, b in zip([own[-1], *own], own)]
    assert math.isclose(plain.score, sum(map(math.log10, mixed)), abs_tol=2e-4 * len(own))


def test_language_model_of_nothing(spark, odd_docs):
    model = fit_ngram_model(odd_docs.limit(0))
    assert [r[0].n_known for r in odd_docs.limit(2).select(score_text(F.col("text"), model)).collect()] == [0, 0]


def test_first_fit_decreasing_equals_the_plain_rule():
    sizes = np.random.default_rng(2).integers(1, 100, 300)
    bins, offsets = first_fit_decreasing(sizes, 100)
    room = []
    for i in np.argsort(-sizes, kind="stable"):
        at = next((b for b, free in enumerate(room) if free >= sizes[i]), len(room))
        room += [100] * (at == len(room))
        assert (bins[i], offsets[i]) == (at, 100 - room[at])
        room[at] -= sizes[i]


def test_packed_ids_are_the_tokenizers(spark, odd_docs):
    from tokenizers import Tokenizer

    # A capital I with a dot becomes two characters in lower case.
    odd_docs = odd_docs.unionByName(spark.createDataFrame([(50, "KADİ. KADİ, İA. aİb. don't. 1st, x.", "tr", "", 0)], DOCS))
    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = pack_documents(odd_docs, path, capacity=64, group_size=4).toPandas()
    ids = {r.doc_id: np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4") for r in odd_docs.collect()}
    assert set(rows.doc_id) == set(ids)
    for r in rows.itertuples():
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 64
    assert pack_documents(odd_docs.limit(0), path).count() == 0


def test_languages(spark, odd_docs):
    words = {"en": "the house and river with young people", "fr": "la maison et les rivières avec des jeunes"}
    docs = spark.createDataFrame([(text, lang) for lang, text in words.items() for _ in range(5)] + [(None, "en"), ("x", None)], "text string, lang string")
    model = fit_language_model(docs)
    asked = ["the young house", "les jeunes maisons", "rivière", "ภาษาไทย", "12 !", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in asked], "text string").select(identify_language(F.col("text"), model)).collect()]
    assert [r.lang for r in got] == ["en", "fr", "fr", "en", "und", "und", "und"] and all(0 <= r.score <= 1 for r in got)
    nothing = fit_language_model(docs.limit(0))
    assert {r[0].lang for r in odd_docs.select(identify_language(F.col("text"), nothing)).collect()} == {"und"}


def test_languages_learn_by_themselves(spark):
    # One language has many words, one a few, and one a single text copied often.
    rng = np.random.default_rng(8)
    made = lambda first, n: ["".join(map(chr, rng.integers(first, first + 9, 5))) for _ in range(n)]
    big, small = made(97, 4000), made(106, 60)
    rows = [(" ".join(rng.choice(big, 200)), "big") for _ in range(400)] + [(" ".join(rng.choice(small, 30)), "small") for _ in range(8)] + [("wyyz zxyw xwz", "copied")] * 3000
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"), sample_docs=300, vocabulary=200, gram_words=100)
    asked = [(" ".join(rng.choice(own, 8)), lang) for own, lang in ((big, "big"), (small, "small")) for _ in range(40)] + [("zxyw wyyz", "copied")]
    got = spark.createDataFrame(asked, "text string, lang string").select("lang", identify_language(F.col("text"), model).alias("l")).collect()
    assert all(r.lang == r.l.lang for r in got)


def test_common_words_equal_plain_counts(spark):
    rng = np.random.default_rng(9)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 300) % 900) for _ in range(30)]
    rows = [(t, lang, 1 + i % 2, 300) for i, t in enumerate(texts) for lang in ("a", "b")[: 1 + i % 3] for _ in range(1 + i % 2)]
    got = {r.lang: r for r in quality_rules.common_words(spark.createDataFrame(rows, "folded string, lang string, copies int, n_words long"), 0.01, buckets=16).collect()}
    for lang in "ab":
        counts = Counter(w for t in {r[0] for r in rows if r[1] == lang} for w in t.split())
        want = sorted(w for w, n in counts.items() if n >= 0.01 * counts.total())
        assert got[lang].common == want and got[lang].all_uses == pytest.approx([*(counts[w] for w in want), counts.total() - sum(counts[w] for w in want)])


def test_quality_rule_counts(spark, odd_docs):
    def repeats(words):
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        return len({j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)})

    twice = PLAIN + "\n\nother words here\n" + PLAIN + "\n \n" + PLAIN.rstrip() + "\n#*$ |<>%&"
    docs = odd_docs.unionByName(spark.createDataFrame([(99, twice, "en", "", 1)], DOCS))
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    for r in docs.collect():
        words = (r.text or "").split()
        assert (got[r.doc_id].n_words, got[r.doc_id].n_repeat_words) == (len(words), repeats(words))
    assert (got[99].n_symbols, got[99].n_dup_lines, got[0].kept, got[7].base_failed) == (8, 1, False, True)


def test_copied_texts_do_not_set_the_measure(spark):
    rng = np.random.default_rng(6)
    vocabulary = ["".join(map(chr, rng.integers(97, 123, 5))) for _ in range(300)]
    chances = 1 / np.arange(5, 305)
    good = [(i, " ".join(rng.choice(vocabulary, 400, p=chances / chances.sum())), "en") for i in range(60)]
    repetitive = " ".join(["".join(map(chr, rng.integers(65, 91, 5))) for _ in range(38)] * 8)
    copies = [(100 + i, repetitive, "en") for i in range(50)] + [(200 + i, good[0][1], "en") for i in range(40)]
    judged = [
        {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
        for rows in (good, good + copies)
    ]
    assert all(judged[1][i] == judged[0][i] and judged[1][i].kept for i, _, _ in good)
    assert not any(judged[1][i].kept for i in range(100, 150)) and all(judged[1][i].kept for i in range(200, 240))


def test_quality_rules_use_no_python(spark, odd_docs):
    plan = quality_rules.judge_quality(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_parts_searched_together_equal_those_searched_alone():
    lattice = PieceLattice(tokenizer("piece_bpe_32k.model"))
    parts = [SPACE, f"{SPACE}the", f"{SPACE}unbelievable,", "aaaaaaaa", "a" * 100, "\n", f"{SPACE}日本語", "😀x", f"{SPACE * 3}--", "é"]
    scores, losses, runs = lattice.parts_best(parts)
    for part, score, loss, ids in zip(parts, scores, losses, runs.lists()):
        best = lattice.part_best(part, 2)
        assert np.isclose(score, best[0].score) and tuple(ids) == best[0].ids
        assert np.isclose(loss, best[0].score - best[1].score) if len(best) > 1 else loss == np.inf


def test_best_segmentations_equal_brute_force(spark, odd_docs):
    lattice = PieceLattice(tokenizer("piece_bpe_32k.model"))

    def every(edges, place):
        return [(0.0, ())] if not place else [(s + w, ids + own) for start, w, own in edges[place] for s, ids in every(edges, start)]

    for text in ("the old\nhat", " 日😀 a ", "  two"):
        whole = SPACE + text.replace(" ", SPACE)
        want = sorted((s for s, _ in every(lattice._edges(whole), len(whole))), reverse=True)[:4]
        got = TextSegmenter(lattice, 4).best(text)
        assert np.allclose([s.score for s in got], want) and all(lattice.decode(s.ids) == text for s in got)
    found = odd_docs.select(segmentation_digest(F.col("text"), tokenizer("piece_bpe_32k.model"), 3).alias("s")).select("s.*").collect()
    assert all(r.round_trip and list(r.scores) == sorted(r.scores, reverse=True) for r in found)


def test_digests_are_of_the_ids_of_each_segmentation(spark):
    texts = [PLAIN, "two  words", "", f"a{SPACE}b"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = docs.select("text", segmentation_digest(F.col("text"), tokenizer("piece_bpe_32k.model"), 3).alias("s")).select("text", "s.*").collect()
    assert {r.text: r.round_trip for r in found} == {t: SPACE not in t for t in texts}
    segmenter = TextSegmenter(PieceLattice(tokenizer("piece_bpe_32k.model")), 3)
    for r in found:
        ids = [s.ids for s in segmenter.best(r.text)]
        assert len(set(ids)) == len(ids) and r.all_crc32 == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids] and r.ids_crc32 == r.all_crc32[0]


def test_piecewise_fingerprints():
    rng = np.random.default_rng(3)
    text, other = (" ".join("".join(map(chr, rng.integers(97, 123, 6))) for _ in range(400)) for _ in range(2))
    own = piecewise_fingerprint(text)
    assert fingerprint_likeness(own, piecewise_fingerprint(text)) == 1
    assert fingerprint_likeness(own, piecewise_fingerprint(text[:1900] + other[:900])) > 0.5
    assert fingerprint_likeness(own, piecewise_fingerprint(other)) == 0
    assert piecewise_fingerprint(None) == piecewise_fingerprint("") and fingerprint_likeness(None, own) == 0


def test_positive_unlabelled_learning_finds_the_negatives():
    rng = np.random.default_rng(4)
    good, bad = rng.normal(1, 1, (900, 3)), rng.normal(-2, 1, (300, 3))
    model = fit_positive_unlabelled(good[:300], np.concatenate((good[300:], bad)), 2 / 3)
    assert (model.score(good) > 0.5).mean() > 0.95 and (model.score(bad) < 0.5).mean() > 0.95


def test_quality_without_labels(spark, odd_docs):
    model = fit_quality_model(odd_docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert model.weights.shape == (FEATURES,)
    assert {r[0] for r in odd_docs.select(quality_score(F.col("text"), model)).collect()} == {0.5}


def test_main_text_leaves_the_furniture_out(spark):
    page = ("<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><ul><li>Home</li></ul></nav><div class='ad'>Buy now</div>"
            f"<article><h1>A title</h1><p>{PLAIN}&amp; more<br>text<p>Short.</p></article><section id='comments'><p>{PLAIN}</p></section><footer>c</footer></body></html>")
    want = f"A title {PLAIN}& more text Short."
    assert main_text(page) == want
    pages = spark.createDataFrame([(page,), (None,), ("",), ("<p",)], "html string")
    assert [r[0] for r in pages.select(extract_main_text(F.col("html"))).collect()][:3] == [want, "", ""]


@pytest.mark.parametrize("page", ["<body><article>{}</article></body>", "<body><main><div>{}</div></main></body>", "<body><div>{}</div></body>"])
def test_main_text_keeps_lists_tables_and_short_sections(page):
    long, items = f"<p>{PLAIN * 3}</p>", [f"Item {i} of the short list" for i in range(5)]
    listed = "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
    parts = [long * 3, listed, "<table><tr><td>Rooms</td><td>4</td></tr></table>", "<section><h2>Price</h2><p>Low.</p></section>", "<div><p>Sold.</p></div>", long * 3]
    body = page.format("".join(parts)).replace("<body>", "<body><nav><a>Home</a></nav>").replace("</body>", "<footer>End</footer></body>")
    text = " ".join([PLAIN.strip()] * 9)
    assert main_text(body) == " ".join([text, *items, "Rooms 4 Price Low. Sold.", text])


@pytest.mark.parametrize("page", [
    "<article class='post comments-open'>{}</article>", "<div class='content with-sidebar'>{}</div>", "<article><section id='related-work'>{}</section></article>",
    "<form id='page'><nav>Home</nav><article>{}</article></form>", "<form><nav>Home</nav><div>{}</div></form>", "<form><div class='widget'><main>{}</main></div></form>", "<article class='comment'>{}</article>",
    "<article>{}</article><div id='comments'><article class='comment'><p>I agree.</p></article></div><div class='site-footer'>End</div>",
])
def test_main_text_is_not_hidden_by_names_or_forms(page):
    for head in ("<head><title>t</title></head>", "<head><title>t</title>"):
        assert main_text(f"<html>{head}<body>{page.format(f'<p>{PLAIN}</p>' * 3)}</body></html>") == " ".join([PLAIN.strip()] * 3)


@pytest.mark.parametrize("furniture", ["<div class='comment-section'>{}</div>", "<div class='user-comments'>{}</div>", "<div id='disqus_thread'>{}</div>", "<div class='ad-block'>{}</div>", "<p class='advert'>{}</p>", "<p class='ad'>{}"])
def test_main_text_leaves_comments_and_adverts_out(furniture):
    page = f"<body><div><p>{PLAIN}</p>{furniture.format('Buy or say something now. ' * 4)}<p>{PLAIN}</p></div></body>"
    assert main_text(page) == " ".join([PLAIN.strip()] * 2)


def test_main_text_keeps_a_title_outside_the_text():
    page = f"<body><nav>Home</nav><div><h1>A title</h1><div class='text'><p>{PLAIN}</p><p>{PLAIN}<span class='comment'>x</span></p></div></div></body>"
    assert main_text(page) == f"A title {PLAIN}{PLAIN}x"


def test_stray_tags_take_time_in_proportion():
    def seconds(n):
        start = time.perf_counter()
        assert main_text("<div>" * n + "</b></i>" * n + f"<p>{PLAIN}</p>") == PLAIN.strip()
        return time.perf_counter() - start

    seconds(100)
    assert seconds(16_000) < 12 * seconds(4_000)


def test_patterns():
    found = lambda text: [(k, text[a:b]) for k, a, b in pii_patterns.pattern_spans(text)]
    assert found("x a@b@c.com. 1.2.3.256, 1.2.3.4.5, 4111 1111 1111 1111, 4111111111111112, +1 (555) 555-0199)") == [
        ("email", "b@c.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0199")]
    assert found("9" * 20_000 + "@") == []


def test_regions_hold_whole_words():
    text = "plain words " * 9 + "mail info @ department.university-of-the-north.example.org now " + "plain words " * 9
    (start, end), = pii.regions(text)
    assert text[start:end].split() == text.split()[text[:start].count(" ") :][: len(text[start:end].split())] and "north.example.org" in text[start:end]
    assert pii.regions("x9" * 50_000) == [(0, 100_000)] and pii.regions("") == pii.regions("no sign") == []


def test_tagger_finds_forms_without_a_pattern(spark):
    rng = np.random.default_rng(11)
    words = ["".join(map(chr, rng.integers(97, 123, int(rng.integers(2, 9))))) for _ in range(500)]
    tagger = fit_tagger(spark.createDataFrame([(" ".join(rng.choice(words, 200)),) for _ in range(60)] + [(None,)], "text string"))
    digits = lambda form: "".join(str(rng.integers(10)) if c == "0" else c for c in form)
    phones = [digits(f) for f in ("(000) 000-0000", "000-000-0000", "0000 000 0000") for _ in range(20)]
    plain = [digits(f) for f in ("0000", "0000-00-00", "0,000", "00:00", "v0.0", "$00", "4000000000000000") for _ in range(20)]
    plain = [p for p in plain if len(p) < 16 or not pii_patterns.passes_luhn(p)]
    rows = [(i, " ".join([*rng.choice(words, 9), own, *rng.choice(words, 9)]), own if i < len(phones) else None) for i, own in enumerate(phones + plain)]
    found = spark.createDataFrame(rows, "id int, text string, own string").select("*", find_personal_data(F.col("text"), tagger).alias("f")).collect()
    spans = {r.id: [r.text[s.start : s.end] for s in r.f.spans] for r in found}
    whole = sum(spans[i] == [own] for i, _, own in rows if own)
    wrong = sum(bool(spans[i]) for i, _, own in rows if not own)
    assert whole >= 0.8 * len(phones) and wrong <= 0.05 * len(plain)


def test_tagger_gradients_and_masking(spark, odd_docs):
    tagger = CharTagger.new(9, 3)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    codes, tags = (x[:2, :10] for x in labelled_windows([PLAIN], 2))

    def loss():
        scores, moves = tagger.emissions(codes), tagger.weights["moves"]
        paths = [scores[:, range(10), p].sum(1) + moves[p[:-1], p[1:]].sum() for p in tags]
        total = scores[:, 0]
        for t in range(1, 10):
            total = np.log(np.exp(total[:, :, None] + moves).sum(1)) + scores[:, t]
        return np.mean([np.log(np.exp(total[i]).sum()) - paths[i][i] for i in range(2)])

    for name, gradient in tagger._gradients(codes, tags).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, ends = tagger.weights[name][at], []
        for step in (1e-4, -1e-4):
            tagger.weights[name][at] = kept + step
            ends.append(loss())
        tagger.weights[name][at] = kept
        assert math.isclose((ends[0] - ends[1]) / 2e-4, gradient[at], rel_tol=1e-2, abs_tol=1e-4), name
    tagger = fit_tagger(odd_docs, steps=3)
    found = odd_docs.select("doc_id", find_personal_data(F.col("text"), tagger).alias("f"), mask_personal_data(F.col("text"), tagger).alias("m"))
    got = {r.doc_id: r for r in found.collect()}
    assert [s.kind for s in got[8].f.base] == ["email", "phone"] and got[8].m.startswith("mail <email> or <phone>")
    assert got[0].m is None and got[1].m == "" and got[3].m == PLAIN
