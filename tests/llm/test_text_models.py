"""Tokens, packing, quality counts, language and toxicity models on small texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from threadscope.llm import language, mixing, packing, quality, toxicity
from threadscope.llm.bpe import BytePairEncoder, BytePairTable, Tokenizer


@pytest.fixture(scope="module")
def bpe_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_library(bpe_path):
    rng = random.Random(5)
    texts = ["", "<|endoftext|> x<|endoftext|>", "aaaaaaa", " \n\n  a  ", "I'll 日本 😀", "é" * 3000]
    texts += ["".join(rng.choice("ab <|>\n\t'sé1漢😀 ") for _ in range(80)) for _ in range(400)]
    want = [e.ids for e in Library.from_file(bpe_path).encode_batch(texts, add_special_tokens=False)]
    assert [i.tolist() for i in BytePairEncoder(BytePairTable(bpe_path)).encode(texts)] == want


def test_encoding_round_trip_in_spark(spark, bpe_path):
    df = spark.createDataFrame([("a b\n",), (None,), ("ü" * 5000,)], "text string")
    tokenizer = Tokenizer(spark, bpe_path)
    rows = df.select("text", tokenizer.decode(tokenizer.encode("text")).alias("back")).collect()
    assert all(r["back"] == (r["text"] or "") for r in rows)


def test_packing_keeps_every_token_and_fits_tightly():
    rng = np.random.default_rng(1)
    docs = [(i, rng.integers(0, 99, n).astype("<u2")) for i, n in enumerate([0, 1, 64, 65, 200, *range(1, 60)])]
    found = {}
    batch = packing.pack(docs, 64, 99, "<u2").to_pylist()
    for row in batch:
        ids, positions = (np.frombuffer(row[c], "<u2") for c in ("input_ids", "position_ids"))
        for doc, piece, a, b in zip(row["doc_ids"], row["pieces"], row["cu_seqlens"], row["cu_seqlens"][1:]):
            found[doc, piece] = ids[a:b]
            assert positions[a:b].tolist() == list(range(b - a))
        assert (ids[row["cu_seqlens"][-1]:] == 99).all()
    for doc, ids in docs:
        pieces = [found[k] for k in sorted(found) if k[0] == doc]
        assert np.array_equal(np.concatenate([np.zeros(0, "<u2"), *pieces]), ids)
    assert len(batch) <= 1.1 * sum(len(d[1]) for d in docs) / 64 + 1


def test_quality_counts():
    # words, characters, symbols, lines, duplicate lines, repeated words
    assert quality.count_text(b"a b c x a b c\n\na b c x a b c\n#") == (15, 15, 1, 3, 1, 14)
    assert quality.count_text("é é".encode()) == (1, 3, 0, 1, 0, 0)
    assert quality.count_text(b"") == (0, 0, 0, 0, 0, 0)


def test_quality_rules_reject_outliers_and_keep_the_rest(spark):
    rng = random.Random(3)
    text = lambda extra="": " ".join(rng.choice(["tree", "house", "river", "stone", "cloud"]) + str(rng.randrange(999)) + extra
                                     for _ in range(80))
    rows = [(i, text(), "en" if i % 2 else None, "s") for i in range(60)]
    rows += [(100, text("###|"), "en", "s"), (101, "short", "en", "s"), (102, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_words", language.F.lit("x"))
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(docs).collect()}
    assert [i for i, k in kept.items() if not k] and all(kept[i] for i in range(60))
    assert not kept[100] and not kept[101] and not kept[102]
    assert quality.judge_quality(docs.limit(0)).count() == 0


# Made-up languages: words over different letters.
def _texts(letters, n, seed):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 7))) for _ in range(30)) for _ in range(n)]


def test_languages_are_told_apart(spark):
    rows = [(i, t, lang) for lang, letters in (("aa", "abcde"), ("bb", "cdefg"))
            for i, t in enumerate(_texts(letters, 40, lang), 100 if lang == "bb" else 0)]
    docs = spark.createDataFrame([*rows, (500, None, "aa"), (501, "12 !", None)], "doc_id long, text string, lang string")
    models = language.train_language_models(docs)
    names, scores, _ = models.predict(_texts("abcde", 9, 77) + _texts("cdefg", 9, 78) + ["", "123"])
    assert names == ["aa"] * 9 + ["bb"] * 9 + ["und"] * 2 and ((0 <= scores) & (scores <= 1)).all()
    assert language.train_language_models(docs.limit(0)).predict(["abc"])[0] == ["und"]


def test_insults_are_found_with_letters_put_in():
    # Made-up insults in made-up texts.
    clean = _texts("abcdehilmnorst", 200, 1)
    toxic = [t + " " + w for t, w in zip(_texts("abcdehilmnorst", 200, 2), ["grumpfkopf", "zwackelux"] * 100)]
    model = toxicity.ToxicityModel.fit(clean + toxic, [0] * 200 + [1] * 200)
    scores = model.scores(["you grumpfkopf", "you grumpxfkopf!", "zwack.elux", "g r u m p f k o p f", "tree and house", ""])
    assert (scores[:4] > 0.5).all() and (scores[4:] < 0.5).all()
    assert (toxicity.ToxicityModel.fit(clean, [0] * 200).scores(["x"]) < 0.5).all()


def test_rates_reach_the_target_tokens(spark):
    rows = [(i, 100, [1.0, 0.0] if i < 80 else [0.1, 0.9]) for i in range(100)] + [(200, 0, [0.5, 0.5])]
    shared = spark.createDataFrame(rows, "doc_id long, tokens long, shares array<double>")
    rated = mixing.mixing_rates(shared, [0.5, 0.5]).collect()
    totals = [sum(r["rate"] * r["tokens"] * r["shares"][k] for r in rated) for k in (0, 1)]
    assert all(abs(t - 5000) < 50 for t in totals) and min(r["rate"] for r in rated) >= 0
    assert min(r["rate"] for r in mixing.mixing_rates(shared, [0.5, 0.5], least_rate=1.0).collect()) >= 1
