"""Raw text scanning: quotes are data, trailing empty fields vanish, line ends
and blank lines, and width checks per query."""

import pytest

from tallyframe.sources import sinks
from tallyframe.sources.text import numbered_lines, scan_delimited, scan_lines
from tallyframe.streaming.sources import text_file_stream

from .textio import read_output


def _raw(tmp_path, name, data: bytes) -> str:
    path = tmp_path / name
    path.write_bytes(data)
    return str(path)


def test_quotes_are_data_and_trailing_fields_vanish(spark, tmp_path):
    # made-up side-file lines
    path = _raw(tmp_path, "a.txt", b'5,"ACME, INC."\n6,Globex,,\n7,\n')
    got = [tuple(r) for r in scan_delimited(spark, path, "assignees", min_fields=1).collect()]
    assert got == [("5", '"ACME'), ("6", "Globex"), ("7", None)]
    with pytest.raises(Exception):
        scan_delimited(spark, path, "assignees", min_fields=2).collect()


def test_line_ends_and_blank_lines(spark, tmp_path):
    path = _raw(tmp_path, "l.txt", b"a\r\nb\rc\n\nd")
    assert [r.line for r in scan_lines(spark, path).collect()] == ["a", "b", "c", "", "d"]
    # numbered lines split at LF only and keep the CR
    got = [(r.line_no, r.line) for r in numbered_lines(spark, path).orderBy("line_no").collect()]
    assert got == [(1, "a\r"), (2, "b\rc"), (3, ""), (4, "d")]


def test_folder_names_that_look_like_numbers_stay_text(spark, tmp_path):
    for name in ("007", "12"):
        (tmp_path / f"file_name={name}").mkdir()
        _raw(tmp_path, f"file_name={name}/part.txt", b"first\nsecond\n")
    want = [("007", 1, "first"), ("007", 2, "second"), ("12", 1, "first"), ("12", 2, "second")]
    assert sorted(map(tuple, numbered_lines(spark, str(tmp_path)).collect())) == want
    assert text_file_stream(spark, str(tmp_path)).schema["file_name"].dataType.simpleString() == "string"


def test_key_value_writers(spark, tmp_path):
    df = spark.createDataFrame([("b", 2, None), ("a", 1, "x")], "k string, n long, v string")
    out = str(tmp_path / "out")
    sinks.write_key_values(df, out, ["k", "n", "v"], order=["k"])
    assert read_output(out) == ["a\t1\tx", "b\t2\t"]
    with pytest.raises(Exception):
        sinks.write_key_values(df, out, ["k", "n"])
    sinks.write_overwrite(df.where("k = 'a'"), out, ["k", "n"])
    assert read_output(out) == ["a\t1"]
