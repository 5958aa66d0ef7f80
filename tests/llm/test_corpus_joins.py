"""Neighbours, near duplicates, archives and conversations against brute force."""

import hashlib
import io
import itertools
import random
import tracemalloc
import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from threadscope.llm import archives, chat, jaccard, neighbours, shingles


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(120, 8))
    vectors[40:80] = vectors[40]  # copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (501, [0.0] * 8), (502, [float("nan")] + [1.0] * 7), (503, [None] * 8), (504, [1.0, 2.0]), (505, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(df, df.filter("vec_id % 10 = 0 or vec_id = 504"), k=5).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for q in range(0, 120, 10):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        want = [int(i) for i in np.lexsort((np.arange(120), distance)) if i != q][:5]
        assert got[q] == want
    assert 504 not in got


def test_neighbours_are_the_same_over_many_small_cells(spark, monkeypatch):
    rng = np.random.default_rng(5)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(90, 4)))],
                               "vec_id long, embedding array<double>")
    search = lambda: sorted(neighbours.nearest_neighbours(df, df.filter("vec_id % 2 = 0"), k=3).collect())
    whole = search()
    monkeypatch.setattr(neighbours, "CELL_VALUES", 40)  # about ten vectors
    assert len(whole) == 45 * 3 and search() == whole


def test_near_duplicate_classes_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(10**6)}"
    texts = {}
    for group in range(12):
        base = [word() for _ in range(rng.choice([3, 6, 9, 40, 200]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 15)):
                copy[rng.randrange(len(copy))] = word()
            texts[len(texts)] = " ".join(copy).title() if rng.random() < 0.3 else "\n".join(copy)
    texts |= {900: None, 901: "", 902: " \t"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("node", F.lit("clashing name"))
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = set(zip(*[words[k:] for k in range(5)])) if len(words) > 4 else {tuple(words)} - {()}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicate_classes(df).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_short_texts_link_to_themselves_plus_one_word(spark):
    rows = []
    for i in range(0, 120, 2):
        words = [f"w{i}x{k}" for k in range(8)]
        rows += [(i, " ".join(words[:7])), (i + 1, " ".join(words))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["component_id"], r["n_links"]) for r in jaccard.near_duplicate_classes(df).collect()}
    assert got == {i: (i - i % 2, 1) for i in range(120)}


def repeated_rows():
    """Linked pairs of texts (1, 2), (3, 4) and (3, 5), where id 3 stands for two
    texts, and a single text 6; every row four times."""
    rows = []
    for name, a, b in (("x", 1, 2), ("y", 3, 4), ("z", 3, 5)):
        words = [f"{name}{k}" for k in range(60)]
        rows += [(a, " ".join(words)), (b, " ".join(words[:52] + [f"{name}new{k}" for k in range(8)]))]
    return [*rows, (6, "alone")] * 4


def test_near_duplicates_of_repeated_rows(spark):
    df = spark.createDataFrame(repeated_rows(), "doc_id long, text string").repartition(3)
    got = sorted((r["doc_id"], r["component_id"], r["n_links"]) for r in jaccard.near_duplicate_classes(df).collect())
    assert got == sorted([(1, 1, 7), (2, 1, 7), (3, 3, 7), (4, 3, 7), (3, 3, 7), (5, 3, 7), (6, 6, 3)] * 4)


def test_pipeline_keeps_one_row_of_each_class(spark):
    rows = [(i, text, "en") for i, text in repeated_rows()] + [(7, None, "en")] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "")
    assert kept.columns == df.columns
    got = sorted((r["doc_id"], (r["text"] or "").split(" ")[0], r["row"]) for r in kept.collect())
    assert got == [(1, "x0", "en"), (3, "y0", "en"), (3, "z0", "en"), (6, "alone", "en"), (7, "", "en")]


def test_archives_read_back(spark, out_dir):
    page = "<p>" + "x" * 200
    rows = [(1, "u", page), (2, None, page), (3, "u\r\nX: y", "short"), (4, "u", "short"), (5, "u", None), (6, "u", page)]
    packages = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), out_dir)
    got = {r["id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in archives.read_archives(packages).collect()}
    assert got == {1: ("response", None, 203), 2: ("revisit", 1, 203), 3: ("response", None, 5),
                   4: ("response", None, 5), 5: ("response", None, 0), 6: ("revisit", 1, 203)}


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    sink = io.BytesIO()
    records = [archives.warc_record({"id": i, "url": "u", "payload": b"abc", "digest": hashlib.sha256(b"abc").hexdigest(),
                                     "refers_to": None}, "2024-01-01T00:00:00Z") for i in range(5)]
    assert archives.write_package(sink, iter(records), per_member=2) == 5
    data = sink.getvalue()
    assert b"PK\x06\x06" in data
    members = archives.package_members(pa.PythonFile(io.BytesIO(data), "r"))
    at, size = members["data/000002.warc.gz"]
    assert archives.parse_record(data[at:at + size])[0] == 4


def test_conversations_read_back(spark):
    # Made-up turns that look like control strings.
    tricky = ["<|end|>\n", r"<\|text|>", "<", "|>", "<|", r"<\\|turn|>a<|text|>", "", None, "é\n"]
    rows = [(c, t, role, tricky[(c + t) % len(tricky)]) for c in range(9)
            for t, role in enumerate(["user", "assistant", "user", "assistant"])]
    rows += [(50, 0, "assistant", "x"), (51, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(df)).collect()}
    for c in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert got[c]["n_turns"] == len(turns) and got[c]["loss_chars"] == len(learned)
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert got[c]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert got[0]["in_order"] and not got[50]["in_order"] and not got[51]["in_order"]


def test_shingles_of_long_lists_of_texts_take_little_memory():
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(900))).encode() for _ in range(1000)]
    texts[10:13] = [b"", b" ", b"one two"]
    alone = [shingles.shingle_sets([t])[0] for t in texts]
    tracemalloc.start()
    together = shingles.shingle_sets(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(np.array_equal(a, b) for a, b in zip(alone, together, strict=True))
    assert shingles.shingle_sets([]) == []
    assert peak < 20 * sum(map(len, texts))
