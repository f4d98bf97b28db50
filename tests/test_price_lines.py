import pytest

from kestrel.sources.price_lines import classify_lines, parse_valid

GOOD = "1,2,3,4,5,6,7,8,9,10,1,99.5"

# Deliberately malformed lines, made up for the test.
CASES = [
    ("", "empty"),
    (" \t ", "empty"),
    ("\r", "empty"),
    ("1,2", "width"),
    (GOOD + ",1", "width"),
    ("a,b,c,d,e,f,g,h,i,j,k,l", "not_number"),
    ("1,2,3,4,5,6,7,8,9,10,1,NA", "not_number"),
    ("1,2,3,4,5,6,7,8,9,10,1,", "not_number"),
    ("1,2,3,4,5,6,7,8,9,nan,1,2", "not_finite"),
    ("1,2,3,4,5,6,7,8,9,-INF,1,2", "not_finite"),
    ("1,2,3,4,5,6,7,8,9,Infinity,1,?", "not_number"),
    ("1,2,3,4,5,6,7,8,9,1e400,1,2", "not_finite"),
    (GOOD, None),
    (GOOD + "\r", None),
    (" 1 ,\t2,+3,-4,.5,6.,7e1,8E-1,9,10,1,99.5", None),
    (GOOD + "\r\r", "not_number"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("f", i, v) for i, (v, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "file string, line_no long, value string")


def test_reasons(lines):
    got = {r["line_no"]: r["reason"] for r in classify_lines(lines).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(CASES)}


def test_parse(lines):
    rows = {r["line_no"]: r for r in parse_valid(lines).collect()}
    assert sorted(rows) == [i for i, (_, reason) in enumerate(CASES) if reason is None]
    odd = rows[14]
    assert [odd[f"c{i}"] for i in range(12)] == [1, 2, 3, -4, 0.5, 6, 70, 0.8, 9, 10, 1, 99.5]
