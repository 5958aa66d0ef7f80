"""Tokenizer, title and n-gram expressions."""

from pyspark.sql import functions as F

from threadscope.functions.text import body_title, ngrams, token_array

CASES = [
    ("Don't well-known", ["dont", "wellknown"]),
    ("café 日本 --", ["caf"]),
    ("a\tb\nc\rd\fe", ["a", "b", "c", "d", "e"]),
    ("a\x0bb c\xa0d", ["ab", "cd"]),
    ("K1 İ2", ["1", "2"]),
    ("&gt; http://a.b/c", ["gt", "httpabc"]),
    ("I.M.O. LOL!!", ["imo", "lol"]),
    ("", []),
    ("!!! ...", []),
]


def test_tokens_match_split_then_clean(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r[0] for r in df.select(token_array("t")).collect()]
    assert got == [toks for _, toks in CASES]


def test_tokens_of_null_are_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(token_array("t")).first()[0] is None


def test_ngrams_never_cross_and_guard_short(spark):
    df = spark.createDataFrame([("a b c d",), ("a",), ("",)], "t string")
    got = [r[0] for r in df.select(ngrams(token_array("t"), 3)).collect()]
    assert got == [["a b c", "b c d"], [], []]


def test_title_cuts_first_line_and_one_cr(spark):
    df = spark.createDataFrame([("one\r\ntwo",), ("solo",), ("x\r\r",), ("\nrest",)], "t string")
    got = [r[0] for r in df.select(body_title("t")).collect()]
    assert got == ["one", "solo", "x\r", ""]
