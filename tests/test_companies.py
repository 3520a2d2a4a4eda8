"""Companies merged over their names, on made-up codes and names with hand-worked results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.plans.companies import assignee_company_groups, assignee_name_variants, class_company_concentration, company_technology_pool, name_key

LINES = "assignee string, company string, line_no int"


@pytest.fixture(scope="module")
def side_files(spark):
    old = [("ASSIGNEE", "NAME", 1), ("1", "ACME, Inc.", 2), ("2", "Acme inc", 3), ("9", "...", 4), ("8", " - ", 5), ("7", None, 6), ("007", "Sté Générale", 7), (" 5", "Acme Inc", 8)]
    new = [("3", "Beta GmbH", 1), ("2", "BETA GmbH", 2), ("4", "beta gmbh", 3), ("4", "Beta-GmbH", 4), ("4", "Beta-GmbH", 5), ("4", "Gamma $", 6), ("+6", "gamma", 7), ("5", "Ste Generale", 8)]
    return spark.createDataFrame(old, LINES), spark.createDataFrame(new, LINES)


def test_name_keys_keep_accents_and_symbols(spark):
    names = ["ACME, Inc.", "É–t　é", "A+B $", "«?»", None]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(name_key("n")).collect()]
    assert got == ["acmeinc", "été", "a+b$", "", None]


def test_companies_follow_chains_of_names(side_files):
    got = {r.assignee: (r.company_id, r.n_codes) for r in assignee_company_groups(*side_files).collect()}
    # 1 and 2 are Acme, and 2, 3 and 4 Beta; names of punctuation only link nothing.
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1), 7: (7, 1), 8: (8, 1), 9: (9, 1)}


def test_companies_match_union_find(spark):
    rng = np.random.default_rng(3)
    lines = [(str(a), f"name {b}", 0) for a, b in zip(rng.integers(0, 400, 500), rng.integers(0, 450, 500))]
    lines += [(str(1000 + i), f"chain {i // 2}", 0) for i in range(60)] + [(str(1000 + i), f"chain {(i + 1) // 2}", 0) for i in range(60)]
    root = {int(a): int(a) for a, _, _ in lines}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    by_name = {}
    for a, name, _ in lines:
        a, b = top(int(a)), top(by_name.setdefault(name, int(a)))
        root[max(a, b)] = min(a, b)
    table = spark.createDataFrame(lines, LINES)
    got = {r.assignee: r.company_id for r in assignee_company_groups(table.limit(300), table).collect()}
    assert got == {a: top(a) for a in root} and got[1059] == 1000


def test_variants_are_spellings_of_one_name(side_files):
    got = {(r.assignee, r.name_key): (r.names, r.n_lines, r.n_other) for r in assignee_name_variants(*side_files).collect()}
    assert got == {(4, "betagmbh"): (["Beta-GmbH", "beta gmbh"], 3, 1)}


@pytest.fixture(scope="module")
def patents(spark):
    rows = [(1, "7", "1"), (1, "7", "1"), (2, "007", "2"), (3, "7", "77"), (4, "7", "88"), (5, "9", "77"), (6, "D7", "1"), (7, "7", "")]
    rows = [(n, c, a, "1985-03-01") for n, c, a in rows] + [(8, "7", "88", "1990-01-01")]
    return spark.createDataFrame(rows, "patent long, nclass string, assignee string, day string").withColumn("grant_date", F.to_date("day"))


def test_concentration_merges_the_codes_of_a_company(side_files, patents):
    got = {(r.nclass, r.decade): tuple(r)[2:] for r in class_company_concentration(patents, assignee_company_groups(*side_files)).collect()}
    # Class 7 of the eighties: two patents of company 1, one each of codes without a name line.
    assert got == {(7, 1980): (4, 3, 6 / 16, 1, 0.5), (9, 1980): (1, 1, 1.0, 77, 1.0), (7, 1990): (1, 1, 1.0, 88, 1.0)}


def test_technology_pool_weighs_by_closeness(side_files, patents):
    got = {(r.company_id, r.decade): tuple(r)[2:] for r in company_technology_pool(patents, assignee_company_groups(*side_files)).collect()}
    near = 2**-0.5  # 77 has one patent each in classes 7 and 9; the others only in 7
    want = {(1, 1980): (2, 1, 2 + 2 * near + 1), (88, 1980): (1, 1, 2 + 2 * near + 1), (77, 1980): (2, 2, 2 * near + 2 + near), (88, 1990): (1, 1, 1.0)}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
