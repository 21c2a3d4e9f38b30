"""Cells and numbers of logger lines, with results worked out by hand."""

import pytest

from stintlab.functions.text import first_cell, split_cells, to_double, to_lap


@pytest.mark.parametrize(
    "line, cells",
    [
        (",5,200", ["", "5", "200"]),
        ('"5"" wing, soft",x', ["5 wing, soft", "x"]),
        ('a "b, c" d,e\r', ["a b, c d", "e"]),
        ('"","",', ["", "", ""]),
        ("", [""]),
        ('x,"open, end', ["x", "open, end"]),
    ],
)
def test_split_cells(spark, line, cells):
    df = spark.createDataFrame([(line,)], "line string")
    assert tuple(df.select(split_cells(df.line), first_cell(df.line)).first()) == (cells, cells[0])


def test_numbers(spark):
    texts = ["5d", "5f", "NaN", "Infinity", "0x1p3", "", " ", "N/A", "1.5", "-2", ".5", "3.", "1e3", " 7 ", "2.9"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(to_double(df.t), to_lap(df.t)).collect()]
    assert got[:8] == [(None, None)] * 8
    assert got[8:] == [(1.5, 1), (-2.0, -2), (0.5, 0), (3.0, 3), (1000.0, 1000), (7.0, 7), (2.9, 2)]
