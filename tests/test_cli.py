"""The command line runs file jobs and operational jobs end to end."""

import pytest

from tallyframe.__main__ import main

from .textio import read_routed, write_input


def test_file_job(spark, tmp_path):
    # made-up quote lines for the test
    src = write_input(tmp_path, "q.txt", ["X,AAA,2009-01-05,9,10.5,9,10,300000", "X,AB,2009-02-05,9,1,9,10,7"])
    out = str(tmp_path / "out")
    main(["--local", "2", "volume_subtotals_routed", src, out])
    assert read_routed(out) == {"0": ["AAA-2009-01\t300000", "AB-2009-02\t7"], "1": ["AAA\t300000", "AB\t7"]}


def test_ingest_and_merge_jobs(spark, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    # made-up raw quote file: a header, one good line and one bad date
    (raw / "q1.csv").write_text("exchange,stock_symbol,date,open,high,low,close,volume\n"
                                "X,AAA,2011-01-03,1,2,1,1.5,5\nX,AAA,2011-13-03,1,2,1,1,5\n")
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    main(["--local", "2", "ingest_quotes", str(raw), table, quarantine])
    assert spark.read.parquet(table).count() == 1
    assert [r.reason for r in spark.read.parquet(quarantine).collect()] == ["bad_date"]
    base = str(tmp_path / "base.parquet")
    spark.createDataFrame([("X", "AAA", "2011-01-03", 1.0, 2.0, 1.0, 9.0, 1, 1.0)],
                          "exchange string, stock_symbol string, trade_date string, open double, high double, "
                          "low double, close double, volume bigint, adj_close double").write.parquet(base)
    merged = str(tmp_path / "merged")
    main(["--local", "2", "merge_quotes", base, str(raw), merged])
    from tallyframe.plans.quote_ingest import read_merged_quotes

    assert [(r.close, r.source) for r in read_merged_quotes(spark, merged).collect()] == [(1.5, "drop")]


def test_wrong_number_of_paths(spark, tmp_path):
    with pytest.raises(SystemExit):
        main(["--local", "2", "volume_by_symbol", str(tmp_path / "only_one")])
