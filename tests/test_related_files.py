"""Files close in subject, on made-up lines, against plain cosines."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyframe.plans import text

LINES = "file_name string, line_no int, line string"


def plain(files, k=5):
    """The result from word counts per file, pair by pair."""
    in_files = Counter(w for words in files.values() for w in set(words))
    profile = {f: {w: n / len(words) * math.log(len(files) / in_files[w]) for w, n in Counter(words).items()} for f, words in files.items()}
    size = {f: math.sqrt(sum(v * v for v in p.values())) for f, p in profile.items()}
    found = []
    for f, p in profile.items():
        near = [(-round(sum(v * profile[g].get(w, 0) for w, v in p.items()) / (size[f] * size[g]), 6), g) for g in files if g != f and size[f] * size[g]]
        found += [(f, rank, g, -s) for rank, (s, g) in enumerate(sorted(n for n in near if n[0] < 0)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_files, words_at_once", [(1000, 4096), (4, 7)])
def test_matches_plain_cosines(spark, monkeypatch, block_files, words_at_once):
    monkeypatch.setattr(text, "BLOCK_FILES", block_files)
    monkeypatch.setattr(text, "WORDS_AT_ONCE", words_at_once)
    rng = random.Random(3)
    files = {f"f{i:02d}": ["all", *(f"w{int(rng.paretovariate(0.6)) % 60}" for _ in range(rng.randint(1, 40)))] for i in range(20)}
    files |= {"é": files["f03"], "Z": files["f03"][::-1], "common": ["all"], "none": []}
    # Without words, "none" still counts as a file; so "all" is not in every one.
    lines = [(f, i, w.upper() + ",") for f, words in files.items() for i, w in enumerate(words or ["--"])]
    got = sorted(tuple(r) for r in text.related_files(spark.createDataFrame(lines, LINES)).collect())
    assert [r[:3] for r in got] == [r[:3] for r in plain(files)]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in plain(files)], abs=1e-9)
    assert ("Z", 1, "f03", 1.0) in got and ("é", 1, "Z", 1.0) in got


def test_words_in_every_file_relate_nothing(spark):
    same = spark.createDataFrame([("a", 1, "one two"), ("b", 1, "two one")], LINES)
    assert text.related_files(same).collect() == [] == text.related_files(same.limit(0)).collect()


def test_two_blocks_of_files_fit_in_little_memory():
    rng, n = np.random.default_rng(1), 600_000
    rows = pd.DataFrame({"file": rng.integers(0, 400, n), "word": rng.integers(0, 1 << 40, 50_000)[rng.integers(0, 50_000, n)], "weight": rng.random(n)})
    rows["block"] = rows["file"] % 2
    tracemalloc.start()
    found = text._closest_files(5)((0, 1), rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 2000 and peak < 100 * n


def test_word_counts_are_not_shuffled_to_meet_a_few_files(spark):
    lines = spark.createDataFrame([(f, i, f"w{i} w{i + k}") for k, f in enumerate("ab") for i in range(5000)], LINES)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, 20_000)
    try:
        plan = text.word_tfidf(lines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    # Words are too many to send to every task, the two files are not.
    assert plan.count("BroadcastHashJoin") == plan.count("SortMergeJoin") == 1


def test_every_word_has_a_number_of_its_own(spark):
    lines = spark.createDataFrame([("a", 1, "One two two"), ("b", 1, "two three"), ("c", 1, None)], LINES)
    rows = text.word_tfidf(lines, "number").collect()
    assert len({r.number for r in rows}) == len({(r.word, r.number) for r in rows}) == 3
    assert [sorted((r.file_name, r.word, r.tfidf) for r in found) for found in (rows, text.word_tfidf(lines).collect())] == [
        [("a", "one", pytest.approx(math.log(3) / 3)), ("a", "two", pytest.approx(math.log(1.5) * 2 / 3)), ("b", "three", pytest.approx(math.log(3) / 2)), ("b", "two", pytest.approx(math.log(1.5) / 2))]] * 2


@pytest.mark.parametrize("side", [1, 2, 5])
def test_any_two_blocks_of_files_share_one_line(spark, side):
    assert text.grid_side(side - 0.5) == side and text.grid_side(5.5) == text.grid_side(7) == 7
    found = text.by_grid_line(spark.range(300), "id", side).agg(F.count("id").alias("n"), F.collect_set("block").alias("blocks")).collect()
    lines = {(r.slope, r.start): set(r.blocks) for r in found}
    blocks = set().union(*lines.values())
    assert len(blocks) == side * side and sum(r.n for r in found) == 300 * (side + 1 if side > 1 else 1)
    assert all(sum({a, b} <= on for on in lines.values()) == 1 for a in blocks for b in blocks if a != b)
    assert all(sum(b in on for (slope, _), on in lines.items() if slope == 0) == 1 for b in blocks)
