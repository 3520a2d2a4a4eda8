"""Collocations, vector links and importance resampling against brute force, on
small made-up tables."""

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyframe.llm.phrases import BUCKETS, PrefixGroups, bucket_of, collocations, hashed_words, prefix_hashes, suffixes, summed_by_language, tree_counts
from tallyframe.llm.resampling import draw_like_target, feature_buckets, fit_gains
from tallyframe.llm.span_crc import span_crc32
from tallyframe.llm.vector_links import Quantised, link_vectors, tile_links

DOCS = "doc_id long, text string, lang string, hash long"


def folded(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


# ---------------------------------------------------------------- collocations


def phrases_by_hand(rows, least, top):
    n, f = Counter(), defaultdict(Counter)
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 6):
                f[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, own in f.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p in candidates for i, j in itertools.combinations(range(len(p) + 1), 2) if j - i < len(p) and own[p] >= own[p[i:j]]}
        found = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((1000 * a * n[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    words = ["New", "york", "city", "of", "the", "é", "日本", "x\0y", "a", "b", "the", "the"]
    rows = [(i, "".join(w + str(rng.choice([" ", " ", "  ", "\t", ", ", "\n", "."], p=[0.5, 0.2, 0.1, 0.05, 0.05, 0.05, 0.05])) for w in rng.choice(words, 60)), ["en", "de", None][i % 3], 7) for i in range(60)]
    rows += [(None, "new york city hall " * 40, "en", 7), (5, None, "en", 7), (6, "", None, 7), (6, "...", "fr", 7), (7, "one two " * 3000, "de", None), rows[0], rows[0]]
    return rows


@pytest.mark.parametrize(("top", "budget"), [(2000, 1_000_000), (7, 300)])
def test_collocations_match_brute_force(spark, texts, top, budget):
    got = collocations(spark.createDataFrame(texts, DOCS).repartition(3), least=12, top=top, budget=budget)
    assert sorted(tuple(r) for r in got.collect()) == phrases_by_hand(texts, 12, top)


def test_collocations_of_nothing(spark, texts):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations(spark.createDataFrame(texts[:2], DOCS)).count() == 0


def test_prefix_groups_keep_to_their_budget():
    _, _, _, hashes, pieces = hashed_words([" ".join(map(str, np.random.default_rng(1).zipf(1.5, 20_000) % 50))])
    words = suffixes(hashes, pieces, 3)
    held = np.stack([np.bincount(bucket_of(h), minlength=BUCKETS) for h in prefix_hashes(words)])
    part, whole = PrefixGroups(held, 500).deal(words)
    assert (part >= 0).all() and set(whole) == {1, 2, 3}
    different = np.unique(np.column_stack((part, words)), axis=0)
    assert np.bincount(different[:, 0].astype(int)).max() <= 1000
    # Suffixes that share a prefix of the length that divides them lie together.
    for k in (1, 2):
        prefixes = {}
        for row, at in zip(words[whole == k][:, :k].tolist(), part[whole == k].tolist()):
            assert prefixes.setdefault(tuple(row), at) == at


def test_counts_are_added_up_from_text_to_text():
    rows = lambda *r: np.array(r, np.uint64).reshape(-1, 3)
    counted = [("en", rows([1, 2, 3], [4, 0, 1])), ("de", rows([1, 2, 5])), ("en", rows()), ("en", rows([0, 9, 1], [1, 2, 4]))]
    together = {lang: r.tolist() for lang, r in summed_by_language(counted)}
    assert together == {"en": [[0, 9, 1], [1, 2, 7], [4, 0, 1]], "de": [[1, 2, 5]]}
    # With no room they are handed on one by one, and nothing is lost or counted twice.
    assert [(lang, r.tolist()) for lang, r in summed_by_language(counted[:2], 1)] == [("en", [[1, 2, 3], [4, 0, 1]]), ("de", [[1, 2, 5]])]
    assert list(summed_by_language([])) == []


def test_tree_counts_are_sums_over_leaves():
    rows = np.array([[1, 2, 3, 5], [1, 2, 0, 1], [1, 4, 0, 2], [7, 8, 9, 1]], np.uint64)
    phrases, n = tree_counts(rows, 1, 2)
    assert {tuple(p): int(c) for p, c in zip(phrases, n)} == {(1, 2): 6, (1, 4): 2, (1, 2, 3): 5}


# ---------------------------------------------------------------- vector links


def test_quantised_products_miss_nothing():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 48))
    vectors = np.concatenate([base, base + rng.normal(size=base.shape) * rng.uniform(0, 0.4, (300, 1)), base[:50] * 1e-200, base[:50] * 1e150])
    own = Quantised(vectors)
    assert np.array_equal(tile_links(own, own, 0.98), own.unit @ own.unit.T >= 0.98)


@pytest.mark.parametrize("block_rows", [7, 4096])
def test_vector_links_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(3)
    seeds = rng.normal(size=(12, 16))
    rows = [(i, (seeds[i % 12] + rng.normal(size=16) * (0.02 + 0.01 * (i % 9))).astype(np.float32).tolist(), i % 2) for i in range(120)]
    rows += [(200 + i, rows[3][1], 1) for i in range(15)] + [(300, rows[3][1], None), (301, None, 1), (302, [0.0] * 16, 1), (303, [*rows[3][1][:15], float("nan")], 1),
             (304, [*rows[3][1][:15], None], 1), (305, [], 1), (306, rows[3][1][:8], 1), (307, [float("inf")] * 16, 1), (308, [-0.0] * 16, 1), (309, [2 * x for x in rows[3][1]], 1)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, digest string").repartition(4)
    got = {r.vec_id: tuple(r)[1:] for r in link_vectors(table, block_rows=block_rows).collect()}
    usable = {i: np.array(v, float) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: k for i, _, k in rows}
    near = defaultdict(set)
    for a, b in itertools.combinations(usable, 2):
        x, y = usable[a], usable[b]
        if label[a] == label[b] and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
            near[a].add(b), near[b].add(a)
    least = {i: i for i, _, _ in rows}
    for _ in rows:
        least = {i: min([least[i], *(least[j] for j in near[i])]) for i in least}
    assert got == {i: (len(near[i]), least[i], least[i] == i) for i in least}


def test_vector_links_of_repeated_and_null_keys(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (None, [1.0, 0.0], 0), (None, [0.0, 1.0], 0)], "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, link_vectors(table).collect()), key=repr) == sorted([(1, 2, 1, True)] * 2 + [(None, 2, 1, False), (None, 0, None, False)], key=repr)
    assert link_vectors(table.limit(0)).count() == 0


# ---------------------------------------------------------------- importance resampling


def test_span_checksums_match_zlib():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 256, 30_000).astype(np.uint8)
    starts = rng.integers(0, 20_000, 900)
    ends = starts + np.concatenate((rng.integers(1, 200, 890), rng.integers(1, 9000, 10)))
    assert span_crc32(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def features(text, longest=1):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))
    return words, [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10_000 for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def test_runs_of_words_are_hashed_as_one():
    texts = ["One-two É日本 3", "", "..", "x" * 500 + " y"]
    of_text, bucket, words = feature_buckets(texts, 3, 10_000)
    assert words.tolist() == [len(features(t)[0]) for t in texts]
    assert all(sorted(bucket[of_text == i].tolist()) == sorted(features(t, 3)[1]) for i, t in enumerate(texts))


def test_draw_matches_the_formula(spark):
    rng = np.random.default_rng(6)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choice(words[: 300 if i % 4 else 40], int(rng.integers(5, 60)))), None, 0) for i in range(200)] + [(500, None, "en", 0), (501, " -- ", "en", 0), (502, "É " * 5000, "en", 0)]
    target = [(i, " ".join(rng.choice(words[:40], 30))) for i in range(20)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    model = fit_gains(docs, spark.createDataFrame(target, "item_id long, text string"))
    got = {r.doc_id: tuple(r)[1:] for r in draw_like_target(docs, model).collect()}
    s, t = (Counter(b for row in table for b in features(row[1])[1]) for table in (rows, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + 10_000) / ((s[b] + 1) * (sum(t.values()) + 10_000))))
    want = {}
    for i, text, _, _ in rows:
        words, own = features(text)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        want[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(fit[: len(fit) // 10], 1):
        want[i][3] = rank
    assert got == {i: tuple(w) for i, w in want.items()}


def test_draw_of_repeated_rows_and_of_nothing(spark):
    docs = spark.createDataFrame([(i, "word " * 20, "en", 0) for i in (1, 1, None, None)], DOCS)
    model = fit_gains(docs, docs.limit(0).select("text"))
    got = draw_like_target(docs, model, percent=75).collect()
    assert len(got) == 4 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert draw_like_target(docs.limit(0), model).count() == 0
