"""Column functions and per-word helpers."""

import pytest
from pyspark.sql import functions as F

from reelsync.functions.cursors import format_cursor
from reelsync.functions.ids import canonical_uuid
from reelsync.functions.stemmers import porter_stem, russian_stem
from reelsync.functions.text import analyze_term

U = "a83a228f-a4a1-4554-b295-977734bbbf80"


def test_canonical_uuid_spellings(spark):
    raw = [U, U.upper(), f"  {U} ", "{" + U + "}", U.replace("-", ""), " {" + U.upper() + "} ",
           "n/a", U[:-1], "{" + U, U[:13] + U[14:], "", None]
    want = [U, U, U, U, U, U, None, None, None, None, None, None]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in df.select(canonical_uuid("raw")).collect()]
    assert got == want


def test_format_cursor_round_trip(spark):
    df = spark.createDataFrame([("2025-09-01 00:00:00",), ("2021-02-03 04:05:06.123456",)], "t string") \
        .select(F.col("t").cast("timestamp").alias("c"))
    rows = df.select(format_cursor("c").alias("text"), "c").collect()
    assert rows[0]["text"] == "2025-09-01 00:00:00.000000"
    assert rows[1]["text"] == "2021-02-03 04:05:06.123456"
    back = spark.createDataFrame([(r["text"],) for r in rows], "t string") \
        .select(F.col("t").cast("timestamp").alias("c")).collect()
    assert [b["c"] for b in back] == [r["c"] for r in rows]


@pytest.mark.parametrize("word,stem", [
    ("caresses", "caress"), ("ponies", "poni"), ("ties", "ti"), ("cats", "cat"),
    ("feed", "feed"), ("agreed", "agre"), ("plastered", "plaster"), ("bled", "bled"),
    ("motoring", "motor"), ("sing", "sing"), ("conflated", "conflat"), ("troubled", "troubl"),
    ("sized", "size"), ("hopping", "hop"), ("falling", "fall"), ("hissing", "hiss"),
    ("failing", "fail"), ("filing", "file"), ("happy", "happi"), ("sky", "sky"),
    ("relational", "relat"), ("conditional", "condit"), ("conformabli", "conform"),
    ("generalizations", "gener"), ("oscillators", "oscil"), ("running", "run"),
    ("stories", "stori"), ("connected", "connect"), ("cities", "citi"), ("wars", "war"),
    ("director's", "director'"), ("adoption", "adopt"), ("controll", "control"),
])
def test_porter(word, stem):
    assert porter_stem(word) == stem


@pytest.mark.parametrize("word,stem", [
    ("красивые", "красив"), ("войны", "войн"), ("мир", "мир"), ("старый", "стар"),
    ("холодный", "холодн"), ("учитель", "учител"), ("машина", "машин"),
])
def test_russian(word, stem):
    assert russian_stem(word) == stem


def test_analyzer_chain_order():
    assert analyze_term("director's") == "director'"
    assert analyze_term("director's", "stem_english") == "director'"
    assert analyze_term("и") is None
    assert analyze_term("войны") == "войн"


def test_a_word_of_many_y_is_stemmed():
    # "ed" goes, then one of the double consonant, and a final y behind a vowel becomes an i.
    assert porter_stem("yyyyyed") == "yyyi" and porter_stem("y" * 200_001 + "ed") == "y" * 199_999 + "i"
