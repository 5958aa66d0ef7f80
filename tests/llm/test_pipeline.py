"""Packed files on disk, and the stages of the corpus pipeline on small made-up tables."""

import random

import numpy as np
import pytest

import corpus_pipeline
from threadscope.llm import packing
from threadscope.session import fresh_output_dir


def test_packed_files_hold_every_token(spark):
    texts = [None, "", "a <|endoftext|> b", "x" + " " * 1_000_000 + "y", "word " * 5000, "é\n\n 日"] + ["one two"] * 50
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    packed = packing.packed_token_rows(docs.repartition(3), length=256)
    rows = packing.read_packed(packing.write_packed(packed, fresh_output_dir(spark, "packed_files")), 256).collect()
    found = {}
    for row in rows:
        ids, positions = np.frombuffer(row["input_ids"], "<u2"), np.frombuffer(row["position_ids"], "<u2")
        for doc, piece, a, b in zip(row["doc_ids"], row["pieces"], row["cu_seqlens"], row["cu_seqlens"][1:]):
            found[doc, piece] = ids[a:b]
            assert positions[a:b].tolist() == list(range(b - a))
    table = packing.BytePairTable(packing.os.path.join(packing.os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.concatenate([np.zeros(0, int), *(found[k] for k in sorted(found) if k[0] == i)])
        assert b"".join(table.pieces[t] for t in ids) == (text or "").encode()
    assert packing.packed_token_rows(docs.limit(0)).count() == 0


# Made-up documents in two made-up languages, with a made-up insult in some of them.
def _documents():
    rng = random.Random(6)
    rows = []
    for i in range(240):
        letters = "abcdefgh" if i % 4 else "stuvwxyz"
        words = ["".join(rng.choice(letters) for _ in range(rng.randrange(3, 8))) for _ in range(80)]
        if i % 6 == 1:
            words[10] = "grumpfkopf"
        rows.append((i, " ".join(words), "aa" if i % 4 else "bb", "web", "clash"))
    copy = rows[3][1]
    rows += [(300, copy, "aa", "web", None), (301, copy + " more", "aa", None, None), (302, None, None, None, None),
             (303, "", "aa", "web", None), (304, "short", "aa", "web", None), (3, copy, "aa", "web", "clash")]
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    folder = fresh_output_dir(spark, "pipeline_tables")
    docs = spark.createDataFrame(_documents(), "doc_id long, text string, lang string, source string, tokens string")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 6 == 1)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_every_stage_takes_effect_on_whole_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    given = {r[0]: r for r in _documents()}
    good = corpus_pipeline.keep_good(spark, docs, tables)
    assert {r[0] for r in _rows(good)} == set(given) - {302, 303, 304} and set(_rows(good)) <= set(given.values())
    clean = corpus_pipeline.drop_toxic(spark, docs, tables)
    assert {r[0] for r in _rows(clean)} == {i for i in given if i >= 240 or i % 6 != 1}
    single = corpus_pipeline.drop_near_duplicates(spark, docs, tables)
    assert [r[0] for r in single.orderBy("doc_id").collect()] == sorted(set(given) - {300, 301})
    mixed = _rows(corpus_pipeline.mix_languages(spark, docs, tables))
    assert set(mixed) == set(given.values())
    share = lambda rows: sum(r[2] == "bb" for r in rows) / len(rows)
    assert share(mixed) > share(_documents()) + 0.02
    tokens = corpus_pipeline.encode_texts(spark, docs, tables).collect()
    assert len(tokens) == len(_documents()) and all(r["decodes"] for r in tokens)


def test_texts_are_encoded_and_decoded_by_one_python_worker_a_task(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    encoded = corpus_pipeline.encode_texts(spark, docs, tables)
    assert encoded._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    tokenizer = corpus_pipeline.Tokenizer(spark)
    apart = docs.select("doc_id", tokenizer.encode("text").alias("token_ids"))
    assert _rows(encoded.select("doc_id", "token_ids")) == _rows(apart)


def test_stages_take_an_empty_table(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0


def test_the_pipeline_runs_from_documents_to_tokens(spark, tables):
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, tables).collect()}
    assert ids == {i for i in range(240) if i % 6 != 1}
