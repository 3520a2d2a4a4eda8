"""Streams read a table in several micro-batches, none over the size limit."""

from tallyframe.streaming import jobs, sources
from tallyframe.streaming.keyed_table import read_current


def test_batches_are_limited_by_size(spark, tmp_path, monkeypatch):
    # Made-up quotes in six files, with room for about two in a batch.
    rows = [("X", f"S{i % 5}", "2001-01-01", i) for i in range(600)]
    quotes = spark.createDataFrame(rows, "exchange string, stock_symbol string, trade_date string, volume long").repartition(6)
    quotes.write.parquet(str(tmp_path / "quotes"))
    size = max(p.stat().st_size for p in (tmp_path / "quotes").glob("*.parquet"))
    monkeypatch.setattr(sources, "BATCH_BYTES", 2 * size)
    query = jobs.start_volume_by_symbol(spark, str(tmp_path / "quotes"), str(tmp_path / "result"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert len(list((tmp_path / "result").glob("batch_id=*"))) >= 3
    got = {r.symbol: r.total_volume for r in read_current(spark, str(tmp_path / "result"), ["symbol"]).collect()}
    assert got == {f"S{k}": sum(i for i in range(600) if i % 5 == k) for k in range(5)}
