"""Whitening, tokenizer alignment and exact duplicates on small made-up tables."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from threadscope.llm import alignment, exactdup, whitening
from threadscope.llm.hotkeys import join_groups
from threadscope.llm.tables import written
from threadscope.session import fresh_output_dir


def test_large_and_small_groups_are_joined_alike(spark):
    keys = ["hot"] * 900 + [f"k{i}" for i in range(250)]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, key string")
    groups = spark.createDataFrame([(k, n, k.upper()) for k, n in Counter(keys).items() if k != "k7"],
                                   "key string, n long, fact string")
    got = sorted((r["id"], r["fact"], r["n"]) for r in join_groups(rows, groups, "key", "n", len(keys)).collect())
    assert got == [(i, k.upper(), 900 if k == "hot" else 1) for i, k in enumerate(keys) if k != "k7"]


def _vectors(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<double>, x string")


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_equals_brute_force(spark, count_copies):
    rng = np.random.default_rng(3)
    kept = (rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6))).tolist()
    kept += [kept[0]] * 40
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    got = whitening.whiten(_vectors(spark, kept + odd), count_copies=count_copies).collect()
    x = np.floor(256 * np.array(kept)).astype(int)
    fit = x if count_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    rows = {r["vec_id"]: r for r in got}
    white = np.array([rows[i]["whitened"] for i in range(len(x))])
    assert len(got) == len(x) and np.allclose(np.abs(white), np.abs(want), atol=1e-9)
    assert all(rows[i]["deviation"] == ((n * v - sums) ** 2).sum() and rows[i]["n"] == n for i, v in enumerate(x))
    assert np.allclose(got[0]["explained"], values[::-1][:4] / values.sum()) and got[0]["identity_error"] < 1e-9


def test_whitening_without_variance_and_of_huge_entries(spark):
    assert whitening.whiten(_vectors(spark, [None])).count() == 0
    same = whitening.by_component(whitening.whiten(_vectors(spark, [[1.0, 2.0]] * 3)))
    assert same.count() == 0
    huge = whitening.whiten(_vectors(spark, [[1e300, 1.0], [0.0, 1.0], [1.0, 3.0]])).collect()
    assert len(huge) == 3 and any(r["deviation"] is None for r in huge)


def test_products_of_sparse_rows_equal_dense_ones():
    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 3, (7, 9)) * (rng.random((7, 9)) < 0.4), rng.integers(0, 3, (9, 5))

    def sparse(m):
        return alignment.Rows(np.r_[0, np.cumsum((m > 0).sum(axis=1))], np.nonzero(m)[1], m[m > 0], m.shape[1])

    def dense(m):
        out = np.zeros((len(m.starts) - 1, m.width), int)
        out[m.owners(), m.columns] = m.values
        return out

    assert (dense(alignment.product(sparse(a), sparse(b))) == a @ b).all()
    assert (dense(alignment.transposed(sparse(a))) == a.T).all()


def test_alignment_of_two_divisions():
    # Bytes abcdef as ab|c|def and a|bc|de|f: groups abc and def.
    found = alignment.align(np.array([2, 1, 3]), np.array([1, 2, 2, 1]))
    assert found.groups_a.tolist() == [0, 0, 1] and found.groups_b.tolist() == [0, 0, 1, 1]
    assert list(zip(found.links.owners(), found.links.columns)) == [(1, 1), (2, 3)]
    assert found.overlaps.values.tolist() == [1, 1, 1, 2, 1]


def _aligned_alone(library, pieces, byte_of, text):
    """Groups of ids of one whole text, from the ends of its tokens."""
    if not text:
        return ""
    a, b = library.encode(" " + text, add_special_tokens=False), pieces.encode(text)
    bytes_a = [bytes(byte_of[c] for c in t) for t in a.tokens]
    bytes_b = [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
               else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return ""
    ends_a, ends_b = (np.cumsum([len(t) for t in x]).tolist() for x in (bytes_a, bytes_b))
    out, last = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        out.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if last < e <= end)
                            for ids, ends in ((a.ids, ends_a), (b, ends_b))))
        last = end
    return ";".join(out)


def test_aligned_texts_equal_whole_text_alignment(spark):
    rng = random.Random(8)
    texts = [None, "", " ", "a", "Don't  stop", " x\n\n y ", "▁a b", "<s> <|endoftext|> 日本語 é", "a b" * 3000, "  " * 500]
    texts += ["".join(rng.choice(["the", "ing", " ", " ", "\n", "é", "日", "x", "'s", "12"]) for _ in range(40))
              for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    stored = written(alignment.aligned_texts(docs), "test_aligned")
    got = {r["doc_id"]: r for r in alignment.with_link_counts(stored).collect()}
    folder = os.environ["TOKENIZER_DIR"]
    library = tokenizers.Tokenizer.from_file(f"{folder}/{alignment.BYTE_LEVEL}")
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECES}")
    byte_of = {c: i for i, c in enumerate(alignment.TokenizerPair._byte_chars())}
    want = [_aligned_alone(library, pieces, byte_of, t) for t in texts]
    assert [got[i]["groups"] for i in range(len(texts))] == want
    links = [[tuple(side.split(",")[-1] for side in g.split("|")) for g in w.split(";") if g] for w in want]
    counts = Counter(link for row in links for link in row)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, row in enumerate(links):
        assert (got[i]["n_links"], got[i]["n_best"], got[i]["count_sum"]) == (
            len(row), sum(counts[x] == best[x[1]] for x in row), sum(counts[x] for x in row))
    assert alignment.with_link_counts(stored.limit(0)).count() == 0


TEXTS = ["a b", "ab", " ab", "a\n\tb", None, "", " \r\n", "ab ", "x" * 50_000, "x " * 50_000, "AB", "ba", "a b"]


def _equal_texts(rows):
    """(id, id that stays, number of equal texts) of every row."""
    groups = defaultdict(list)
    for i, text in rows:
        groups["".join(c for c in text or "" if c not in exactdup.SPACES)].append((-len(text or ""), i))
    return sorted((i, min(g)[1], len(g)) for g in groups.values() for _, i in g)


@pytest.mark.parametrize("digest", [exactdup.sha256_of, lambda content: F.length(content).cast("string").cast("binary")])
def test_exact_duplicates_equal_brute_force(spark, out_dir, digest):
    """Also with a digest that tells texts apart by their length only."""
    rows = list(enumerate(TEXTS)) + [(0, TEXTS[0]), (3, TEXTS[3])]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, digest string")
    docs.repartition(3).write.parquet(f"{out_dir}/docs")
    got = exactdup.exact_duplicates(spark, f"{out_dir}/docs", digest=digest).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == _equal_texts(rows)
    assert sum(r["kept"] for r in got) == len({r["keep_id"] for r in got})
    assert all(r["doc_id"] == r["keep_id"] for r in got if r["kept"])


def test_later_fingerprints_meet_earlier_ones(spark, out_dir):
    rows = list(enumerate(TEXTS))
    state, arrived = fresh_output_dir(spark, "test_state"), f"{out_dir}/prints"
    for part in (rows[:5], rows[5:], []):
        folder = fresh_output_dir(spark, "test_docs")
        spark.createDataFrame(part, "doc_id long, text string").write.parquet(folder)
        docs = exactdup._located(spark, folder, "doc_id", "text")
        prints = docs.select("doc_id", "rank", exactdup.sha256_of(exactdup.without_spaces(F.col("text"))).alias("digest"))
        prints.write.mode("append").parquet(arrived)
        seen = exactdup.seen_digests(spark, arrived, state, files_per_batch=1)
        done = rows[:5] if part == rows[:5] else rows
        assert sorted((~r["keep"]["id_from_end"], r["n"]) for r in seen.collect()) == sorted(
            {(keep, n) for _, keep, n in _equal_texts(done)})


def test_no_documents_have_no_duplicates(spark, out_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{out_dir}/none")
    assert exactdup.exact_duplicates(spark, f"{out_dir}/none").count() == 0
