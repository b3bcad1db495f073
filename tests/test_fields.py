import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from granary.functions.fields import (
    parse_int_or_null,
    parse_int_or_zero,
    parse_int_strict,
    split_fields,
    trim_control,
    trim_plain,
)


def one(spark, col, value):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(col(F.col("s")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "line, fields",
    [
        ("", [""]),
        (",,,", []),
        ("a,,b,,", ["a", "", "b"]),
        (" a , b", [" a ", " b"]),
        ('"x, y",1', ['"x', " y\"", "1"]),
        ("a", ["a"]),
        (",a", ["", "a"]),
    ],
)
def test_split_drops_trailing_empty_fields(spark, line, fields):
    assert one(spark, split_fields, line) == fields


def test_trim_strips_control_characters_but_not_no_break_space(spark):
    assert one(spark, trim_control, "\x00\t a b \x1f") == "a b"
    assert one(spark, trim_control, " China ") == " China"


@pytest.mark.parametrize("text, value", [("", 0), ("12", 12), ("+20", 20), ("003", 3), ("-7", -7), ("2147483648", 2147483648)])
def test_import_parse_accepts(spark, text, value):
    assert one(spark, lambda c: parse_int_or_zero(c, "import"), text) == value


@pytest.mark.parametrize("text", ["5.0", " 5", " ", "x", "1 2"])
def test_import_parse_fails_the_job(spark, text):
    with pytest.raises(PySparkException):
        one(spark, lambda c: parse_int_or_zero(c, "import"), text)


def test_strict_parse_trims_and_rejects_empty(spark):
    assert one(spark, lambda c: parse_int_strict(c, "stock"), " 120 ") == 120
    with pytest.raises(PySparkException):
        one(spark, lambda c: parse_int_strict(c, "stock"), "")
    with pytest.raises(PySparkException):
        one(spark, lambda c: parse_int_strict(c, "stock"), "5.0")


def test_lenient_parse_gives_null(spark):
    assert one(spark, parse_int_or_null, " 42 ") == 42
    assert one(spark, parse_int_or_null, "n/a") is None
    assert one(spark, parse_int_or_null, "99999999999999999999") is None


def test_split_with_a_field_limit_keeps_leading_fields_exact(spark):
    df = spark.createDataFrame([("a,b,c,d,,",), ("a,,",), (",,,",), ("",)], "s string")
    got = [r["f"] for r in df.select(split_fields("s", 2).alias("f")).collect()]
    assert got == [["a", "b", "c,d"], ["a"], [], [""]]


def split_like_the_format(line: str) -> list[str]:
    """Plain-Python statement of the rule: split on every comma, drop trailing empty fields."""
    parts = line.split(",")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def test_split_and_trim_match_a_plain_statement_of_the_rules(spark):
    import random

    rnd = random.Random(3)
    alphabet = [",", ",", "a", "B", " ", "\t", "\x00", " ", "é", "1"]
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(2000)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    got = df.select("i", split_fields("s").alias("f"), F.transform(split_fields("s"), trim_control).alias("t")).collect()
    for r in got:
        line = lines[r["i"]]
        assert r["f"] == split_like_the_format(line), repr(line)
        assert r["t"] == [x.strip("".join(chr(c) for c in range(0x21))) for x in split_like_the_format(line)]


def test_lenient_integers_match_a_plain_statement(spark):
    import random
    import re

    rnd = random.Random(5)
    pieces = ["+", "-", "0", "7", "9", " ", "\t", ".", "x", "٣", "00", "9223372036854775807", "1"]
    values = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 4))) for _ in range(1500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    strip = "".join(chr(c) for c in range(0x21))
    for r in df.select("i", parse_int_or_null("v").alias("n")).collect():
        t = values[r["i"]].strip(strip)
        ok = re.fullmatch(r"[+-]?[0-9]+", t, flags=re.ASCII) and -(2**63) <= int(t) < 2**63
        assert r["n"] == (int(t) if ok else None), repr(values[r["i"]])


def test_trimming_a_plain_column_equals_the_full_trim(spark):
    values = ["", " ", "a", " a", "a ", "\t a b\x00", "!", "\u00a0a\u00a0", "\u00e9 ", " \u00e9", "\x1f", None]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(trim_plain("v"), trim_control("v")).collect()
    assert [r[0] for r in got] == [r[1] for r in got]
