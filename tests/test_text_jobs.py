"""File-to-file jobs over small hand-made text inputs, including header rows,
repeated keys, odd separators and boundary values."""

import pytest

from tallyframe.plans import customers, patents, staff, stocks, text

from .textio import read_output, read_routed, write_input

# Made-up raw input lines for the tests below.
QUOTES = [
    "exchange,stock_symbol,date,open,high,low,close,volume",
    "X,AAA,2009-01-05,9,10.5,9,10,300000",
    "X,AAA,2009-01-06,9,10.25,9,10,300001",
    "X,AAA,2009-02-02,9,12,9,10,100",
    "exchange,stock_symbol,date,open,high,low,close,volume",
    "X,BBB,2009-01-05,9,-3.0,9,10,400000",
    "X,BBB,2009-02-03,9,NaN,9,10,500000",
    "X,BBB,2009-02-04,9,7.0,9,10,3000000000",
]

PATENTS = [
    '"PATENT","GYEAR",c2,c3,c4,c5,"ASSIGNEE",c7,c8,"NCLASS",c10',
    "101,1970,,,,,5,,,2,x",
    "102,1970,,,,,,,,7,x",
    "103,1971,,,,,9,,,99,x",
    "104,1971,,,,,006,,,,x",
    "105,,,,,, 5,,,+2,x",
]
CLASSES = ["class\ttitle", "002\tOld title", "7\tTools", "", "D01\tDesigns", "2\tApparel"]
ASSIGNEES = ['"ASSIGNEE","NAME"', '5,"ACME, INC."', "6,Globex", "8,No Patents"]

LINES = [
    "The cat, the CAT.",
    "",
    "  don't -- café\ta\U0001F600",
    "apple orange planets elephant strawberry grasshopper",
]


@pytest.fixture
def quotes_file(tmp_path):
    return write_input(tmp_path, "quotes.txt", QUOTES)


def test_volume_by_symbol(spark, tmp_path, quotes_file):
    out = str(tmp_path / "out")
    stocks.write_volume_by_symbol(spark, quotes_file, out)
    assert read_output(out) == ["AAA\t600101", "BBB\t3000900000"]


def test_monthly_high_above_volume(spark, tmp_path, quotes_file):
    out = str(tmp_path / "out")
    stocks.write_monthly_high_above_volume(spark, quotes_file, out)
    assert read_output(out) == ["AAA-2009-01\t10.25", "BBB-2009-01\t0.0", "BBB-2009-02\t7.0"]


def test_volume_subtotals(spark, tmp_path, quotes_file):
    out = str(tmp_path / "out")
    stocks.write_volume_subtotals(spark, quotes_file, out)
    assert read_output(out) == [
        "AAA\t600101", "AAA-2009-01\t600001", "AAA-2009-02\t100",
        "BBB\t3000900000", "BBB-2009-01\t400000", "BBB-2009-02\t3000500000",
    ]


def test_volume_subtotals_routed(spark, tmp_path, quotes_file):
    out = str(tmp_path / "out")
    stocks.write_volume_subtotals_routed(spark, quotes_file, out)
    assert read_routed(out) == {
        "0": ["AAA-2009-01\t600001", "AAA-2009-02\t100", "BBB-2009-01\t400000", "BBB-2009-02\t3000500000"],
        "1": ["AAA\t600101", "BBB\t3000900000"],
    }


def test_monthly_high(spark, tmp_path, quotes_file):
    out = str(tmp_path / "out")
    stocks.write_monthly_high(spark, quotes_file, out)
    assert read_output(out) == ["AAA-2009-01\t10.5", "AAA-2009-02\t12.0", "BBB-2009-01\t0.0", "BBB-2009-02\t7.0"]


def test_monthly_high_accepts_five_field_rows(spark, tmp_path):
    path = write_input(tmp_path, "q.txt", ["X,AAA,2009-01-05,9,10.5"])
    out = str(tmp_path / "out")
    stocks.write_monthly_high(spark, path, out)
    assert read_output(out) == ["AAA-2009-01\t10.5"]


@pytest.mark.parametrize("bad", ["", "X,AAA,2009-01-05,9,10.5,9,10,12.5"])
def test_volume_by_symbol_fails_on_blank_or_fractional_volume(spark, tmp_path, bad):
    path = write_input(tmp_path, "q.txt", QUOTES + [bad])
    with pytest.raises(Exception):
        stocks.write_volume_by_symbol(spark, path, str(tmp_path / "out"))


def test_short_date_fails(spark, tmp_path):
    path = write_input(tmp_path, "q.txt", ["X,AAA,2009,9,10.5,9,10,5"])
    with pytest.raises(Exception):
        stocks.write_monthly_high(spark, path, str(tmp_path / "out"))


def test_bad_price_on_light_day_is_filtered_before_parsing(spark, tmp_path):
    path = write_input(tmp_path, "q.txt", QUOTES + ["X,CCC,bad,9,oops,9,10,100"])
    out = str(tmp_path / "out")
    stocks.write_monthly_high_above_volume(spark, path, out)
    assert read_output(out) == ["AAA-2009-01\t10.25", "BBB-2009-01\t0.0", "BBB-2009-02\t7.0"]


def test_short_symbols_are_routed(spark, tmp_path):
    path = write_input(tmp_path, "q.txt", ["X,AB,2009-01-05,9,10.5,9,10,5"])
    out = str(tmp_path / "out")
    stocks.write_volume_subtotals_routed(spark, path, out)
    assert read_routed(out) == {"0": ["AB-2009-01\t5"], "1": ["AB\t5"]}


def test_existing_output_fails(spark, tmp_path, quotes_file):
    out = str(tmp_path / "out")
    stocks.write_volume_by_symbol(spark, quotes_file, out)
    with pytest.raises(Exception):
        stocks.write_volume_by_symbol(spark, quotes_file, out)


def test_patents_per_year(spark, tmp_path):
    p = write_input(tmp_path, "patents.txt", PATENTS)
    out = str(tmp_path / "out")
    patents.write_patents_per_year(spark, p, out)
    assert read_output(out) == ["\t1", "1970\t2", "1971\t2"]


def test_patent_class_titles(spark, tmp_path):
    p = write_input(tmp_path, "patents.txt", PATENTS)
    c = write_input(tmp_path, "classes.txt", CLASSES)
    out = str(tmp_path / "out")
    patents.write_patent_class_titles(spark, p, c, out)
    assert sorted(read_output(out)) == sorted(["101\tApparel", "102\tTools", "105\tApparel"])


def test_patent_class_titles_fails_on_short_patent_row(spark, tmp_path):
    p = write_input(tmp_path, "patents.txt", PATENTS + ["106,1970,,,,,5,,,"])
    c = write_input(tmp_path, "classes.txt", CLASSES)
    with pytest.raises(Exception):
        patents.write_patent_class_titles(spark, p, c, str(tmp_path / "out"))


def test_patent_class_titles_fails_on_class_without_title(spark, tmp_path):
    p = write_input(tmp_path, "patents.txt", PATENTS)
    c = write_input(tmp_path, "classes.txt", CLASSES + ["7"])
    with pytest.raises(Exception):
        patents.write_patent_class_titles(spark, p, c, str(tmp_path / "out"))


def test_patent_class_titles_fails_on_empty_lookup(spark, tmp_path):
    p = write_input(tmp_path, "patents.txt", PATENTS)
    c = write_input(tmp_path, "classes.txt", ["class\ttitle", "", "D01\tDesigns"])
    with pytest.raises(ValueError):
        patents.write_patent_class_titles(spark, p, c, str(tmp_path / "out"))


def test_patent_assignee_names(spark, tmp_path):
    p = write_input(tmp_path, "patents.txt", PATENTS)
    a = write_input(tmp_path, "assignees.txt", ASSIGNEES)
    out = str(tmp_path / "out")
    patents.write_patent_assignee_names(spark, p, a, out)
    assert sorted(read_output(out)) == sorted(['101\t"ACME', "104\tGlobex", "103\t"])


def test_repeated_assignee_takes_greatest_name(spark, tmp_path):
    p = write_input(tmp_path, "patents.txt", ["101,1970,,,,,5,,,2,x"])
    a = write_input(tmp_path, "assignees.txt", ["5,B", "5,A"])
    out = str(tmp_path / "out")
    patents.write_patent_assignee_names(spark, p, a, out)
    assert read_output(out) == ["101\tB"]


def test_employee_departments(spark, tmp_path):
    e = write_input(tmp_path, "emp.txt", ["ann,10", "bob,20", "cy,10,extra", "ann,10"])
    d = write_input(tmp_path, "dept.txt", ["10,Sales", "20,Ops", "30,Legal", "10,Marketing"])
    out = str(tmp_path / "out")
    staff.write_employee_departments(spark, e, d, out)
    assert sorted(read_output(out)) == sorted(["ann\tMarketing", "bob\tOps", "cy\tMarketing", "ann\tMarketing"])


def test_unknown_department_fails_even_for_a_count(spark, tmp_path):
    e = write_input(tmp_path, "emp.txt", ["ann,10", "dee,99"])
    d = write_input(tmp_path, "dept.txt", ["10,Sales"])
    df = staff.employee_departments(staff._read(spark, e, "employees"), staff._read(spark, d, "departments", True))
    with pytest.raises(Exception):
        df.count()


def test_empty_department_list_fails(spark, tmp_path):
    e = write_input(tmp_path, "emp.txt", ["ann,10"])
    empty = spark.createDataFrame([], "dept_id string, dept_name string, line_no int")
    with pytest.raises(ValueError):
        staff.employee_departments(staff._read(spark, e, "employees"), empty)


def test_customer_spend(spark, tmp_path):
    c = write_input(tmp_path, "custs.txt", ["1,Kim,x", "2,Lee,x", "10,Kim,x"])
    t = write_input(tmp_path, "txns.txt", ["t1,d,1,40.33", "t2,d,1,198.44", "t3,d,10,0.5", "t4,d,01,2.25"])
    out = str(tmp_path / "out")
    customers.write_customer_spend(spark, c, t, out)
    expected = ["\t1\t2.250000", "Kim\t2\t238.770004", "Kim\t1\t0.500000", "Lee\t0\t0.000000"]
    assert read_output(out) == expected
    customers.write_customer_spend(spark, c, t, out)
    assert read_output(out) == expected


def test_customer_spend_fails_on_header_line(spark, tmp_path):
    c = write_input(tmp_path, "custs.txt", ["1,Kim,x"])
    t = write_input(tmp_path, "txns.txt", ["txn,date,cust,amount", "t1,d,1,40.33"])
    with pytest.raises(Exception):
        customers.write_customer_spend(spark, c, t, str(tmp_path / "out"))


def test_customer_with_empty_name(spark, tmp_path):
    c = write_input(tmp_path, "custs.txt", ["3,,x"])
    t = write_input(tmp_path, "txns.txt", ["t1,d,3,1.5"])
    out = str(tmp_path / "out")
    customers.write_customer_spend(spark, c, t, out)
    assert read_output(out) == ["\t1\t1.500000"]


@pytest.fixture
def lines_file(tmp_path):
    return write_input(tmp_path, "lines.txt", LINES)


def test_word_counts(spark, tmp_path, lines_file):
    out = str(tmp_path / "out")
    text.write_word_counts(spark, lines_file, out)
    assert read_output(out) == [
        "\t1", "CAT\t1", "The\t1", "a\t1", "apple\t1", "caf\t1", "cat\t1", "dont\t1",
        "elephant\t1", "grasshopper\t1", "orange\t1", "planets\t1", "strawberry\t1", "the\t1",
    ]


def test_word_counts_by_length_band(spark, tmp_path, lines_file):
    out = str(tmp_path / "out")
    text.write_word_counts_by_length_band(spark, lines_file, out)
    assert read_routed(out) == {
        "0": ["< - 0>\t1", "<A - 1>\t1", "<APPLE - 5>\t1", "<CAF - 3>\t1", "<CAT - 3>\t2", "<DONT - 4>\t1", "<THE - 3>\t2"],
        "1": ["<ORANGE - 6>\t1", "<PLANETS - 7>\t1"],
        "2": ["<ELEPHANT - 8>\t1", "<STRAWBERRY - 10>\t1"],
        "3": ["<GRASSHOPPER - 11>\t1"],
    }


def test_word_length_histogram(spark, tmp_path, lines_file):
    out = str(tmp_path / "out")
    text.write_word_length_histogram(spark, lines_file, out)
    assert read_output(out) == ["2\t1", "3\t3", "4\t3", "5\t2", "6\t1", "7\t1", "8\t1", "10\t1", "11\t1"]


def test_other_white_space_is_part_of_a_token(spark):
    df = spark.createDataFrame([("f", 1, "a\x0bb c\u00a0d")], "file_name string, line_no int, line string")
    got = {r.word: r.n for r in text.word_counts(df).collect()}
    # vertical tab and no-break space are not separators
    assert got == {"ab": 1, "cd": 1}


def test_last_line_wins_across_file_splits(spark, tmp_path):
    lines = ["2\tfirst"] + [f"{1000 + i}\tfiller title number {i}" for i in range(400)] + ["002\tlast"]
    path = write_input(tmp_path, "classes.txt", lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        classes = patents.read_classes(spark, path)
        assert classes.rdd.getNumPartitions() > 4
        got = {r.nclass: r.title for r in patents.class_lookup(classes).where("nclass = 2").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {2: "last"}


def test_table_writers(spark, tmp_path):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for write, query in ((patents.write_patent_exact_dedup, patents.patent_exact_dedup_query),
                         (patents.write_patent_enriched_listing, patents.patent_enriched_listing_query),
                         (text.write_word_file_index, text.word_file_index_query)):
        out = str(tmp_path / write.__name__)
        write(spark, root, out)
        written = spark.read.parquet(out)
        expected = query(spark, root)
        assert written.columns == expected.columns
        assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
        with pytest.raises(Exception):
            write(spark, root, out)
