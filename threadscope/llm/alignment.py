"""Alignment of two tokenizers over the same texts.

The tokens of a text form a matrix of tokens by bytes, in compressed sparse rows.
The product of one tokenizer's matrix with the other's transpose holds, for every
two tokens, the bytes that they share.  Where two such tokens end together, a group
of tokens closes that stands for the same bytes in both.  Tokens by groups are
matrices again, whose product links the tokens that close a group.

Texts are cut at single spaces: no token of either kind reaches over such a place,
so only the distinct pieces of a block of texts are tokenized and aligned.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.llm.words import Numbered

SLICE_CHARS = 500_000
RUN = 100  # pieces that are encoded together
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# One space between two other characters, and white space that isn't such a space.
CUT = re.compile(r"(?<=\S) (?=\S)")
WIDE = re.compile(r"\s\s|\A\s|\s\Z")


class Rows(NamedTuple):
    """A matrix in compressed sparse rows."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def owners(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def incidence(starts: np.ndarray, columns: np.ndarray, width: int) -> Rows:
    return Rows(starts, columns, np.ones(len(columns), np.int64), width)


def transposed(m: Rows) -> Rows:
    order = np.argsort(m.columns, kind="stable")
    starts = np.r_[0, np.cumsum(np.bincount(m.columns, minlength=m.width))]
    return Rows(starts, m.owners()[order], m.values[order], len(m.starts) - 1)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one range after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def product(a: Rows, b: Rows) -> Rows:
    """``a`` times ``b`` row by row: an entry (i, k) of ``a`` adds row k of ``b``,
    times its value, to row i of the result."""
    sizes = np.diff(b.starts)[a.columns]
    entries = ranges(b.starts[a.columns], sizes)
    key = np.repeat(a.owners(), sizes) * b.width + b.columns[entries]
    values = np.repeat(a.values, sizes) * b.values[entries]
    if (key[1:] < key[:-1]).any():
        order = np.argsort(key, kind="stable")
        key, values = key[order], values[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    row, column = np.divmod(key[first], max(1, b.width))
    starts = np.r_[0, np.cumsum(np.bincount(row, minlength=len(a.starts) - 1))]
    return Rows(starts, column, np.add.reduceat(values, first) if len(key) else values, b.width)


class Alignment(NamedTuple):
    """Tokens that share bytes, with how many; the group of every token; and the
    tokens that end together, each as pairs of token numbers."""

    overlaps: Rows
    groups_a: np.ndarray
    groups_b: np.ndarray
    links: Rows


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align two divisions of the same bytes, given the sizes of their tokens."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    total = int(ends_a[-1]) if len(ends_a) else 0
    every = np.arange(total)
    overlaps = product(incidence(np.r_[0, ends_a], every, total),
                       transposed(incidence(np.r_[0, ends_b], every, total)))
    left, right = overlaps.owners(), overlaps.columns
    closing = ends_a[left] == ends_b[right]
    ends = ends_a[left[closing]]
    groups_a, groups_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)

    def last(groups: np.ndarray, token_ends: np.ndarray) -> Rows:
        closes = ends[groups] == token_ends if len(groups) else np.zeros(0, bool)
        return incidence(np.r_[0, np.cumsum(closes)], groups[closes], len(ends))

    return Alignment(overlaps, groups_a, groups_b,
                     product(last(groups_a, ends_a), transposed(last(groups_b, ends_b))))


class TokenizerPair:
    """A byte-level BPE file (A) and a piece model with byte fallback (B)."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self.a = tokenizers.Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        char_bytes = {c: i for i, c in enumerate(self._byte_chars())}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            self.bytes_a[i] = bytes(map(char_bytes.__getitem__, token))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.bytes_a, self.bytes_b))
        # A link is the first id times the second vocabulary's size, plus the second id.
        self.link_type = "<u4" if len(self.bytes_a) * len(self.bytes_b) < 1 << 32 else "<u8"
        # A piece with a space after another character would reach over a cut.
        self.cuts = not any(re.search(b"[^ ] ", p) for p in self.bytes_b)

    @staticmethod
    def _byte_chars() -> list[str]:
        """Characters that stand for the 256 bytes in a byte-level vocabulary:
        printable Latin-1 characters for themselves, then code points from 256."""
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        rest = iter(range(256, 512))
        return [chr(b if b in plain else next(rest)) for b in range(256)]

    def pieces(self, text: str) -> list[str]:
        """Parts of a text, the single spaces between them left out."""
        if not self.cuts:
            return [text]
        return CUT.split(text) if WIDE.search(text) else text.split(" ")

    def _keeps(self, ids_a: list[int], ids_b: list[int], text: str) -> bool:
        """Whether both kinds of tokens hold exactly a space and the text."""
        want = b" " + text.encode()
        return (b"".join(map(self.bytes_a.__getitem__, ids_a)) == want
                and b"".join(map(self.bytes_b.__getitem__, ids_b)) == want)

    def _encode_all(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of each text after a space, which the piece model adds itself."""
        encoded = self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        return list(zip((e.ids for e in encoded), self.b.encode(texts, num_threads=1)))

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of either kind, and which pieces have any: those that both
        tokenizers keep byte by byte.

        Pieces are encoded in runs, with the single spaces back between them; pieces
        with white space at an end are encoded alone.
        """
        wide = [i for i, p in enumerate(pieces) if p.strip() != p]
        starts = sorted({*range(0, len(pieces), RUN if self.cuts else 1), *wide, *(i + 1 for i in wide)} - {len(pieces)})
        ends = [*starts[1:], len(pieces)]
        runs = [" ".join(pieces[a:b]) for a, b in zip(starts, ends)] if pieces else []
        kept, out = np.ones(len(pieces), bool), []
        for a, b, run, ids in zip(starts, ends, runs, self._encode_all(runs)):
            if self._keeps(*ids, run):
                out.append(ids)
                continue
            for i, own in enumerate(self._encode_all(pieces[a:b]), a):
                kept[i] = self._keeps(*own, pieces[i])
                if kept[i]:
                    out.append(own)
        ids_a, ids_b = (np.array([i for ids in out for i in ids[side]], np.int64) for side in (0, 1))
        return ids_a, ids_b, kept


def decimals(numbers: np.ndarray, after: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The numbers in decimal, each followed by its character, and the end of each."""
    powers = 10 ** np.arange(len(str(numbers.max(initial=0))))[::-1]
    shown = np.c_[numbers[:, None] >= powers, np.ones(len(numbers), bool)]
    shown[:, -2] = True
    digits = np.c_[numbers[:, None] // powers % 10 + ord("0"), after].astype(np.uint8)
    return digits[shown].tobytes(), np.cumsum(shown.sum(axis=1))


def group_texts(ids_a: np.ndarray, ids_b: np.ndarray, found: Alignment) -> tuple[bytes, np.ndarray]:
    """The groups in order, such as ``a1,a2|b1;a3|b2,b3;``, and the end of each."""
    last_a, last_b = found.links.owners(), found.links.columns
    place_a = np.arange(len(ids_a)) + np.r_[0, last_b + 1][found.groups_a]
    place_b = np.arange(len(ids_b)) + (last_a + 1)[found.groups_b]
    ids = np.empty(len(ids_a) + len(ids_b), np.int64)
    ids[place_a], ids[place_b] = ids_a, ids_b
    after = np.full(len(ids), ord(","))
    after[place_a[last_a]], after[place_b[last_b]] = ord("|"), ord(";")
    text, ends = decimals(ids, after)
    return text, ends[place_b[last_b]]


def align_block(pair: TokenizerPair, texts: list[str]) -> list[tuple[int, int, int, bytes, bytes]]:
    """For each text the numbers of A and B tokens and of groups, the linked id
    pairs and the groups as text.  Texts that a tokenizer doesn't keep byte by byte
    have no tokens."""
    number = Numbered()
    owners = []
    for text in texts:
        keys = pair.pieces(text) if text else []
        owners.append(np.fromiter(map(number.__getitem__, keys), np.int64, len(keys)))
    pieces = list(number)
    ids_a, ids_b, kept = pair.encode(pieces)
    sizes_a, sizes_b = pair.sizes_a[ids_a], pair.sizes_b[ids_b]
    found = align(sizes_a, sizes_b)
    # Every piece ends in a link, which closes a group.
    piece_ends = np.cumsum(np.where(kept, [1 + len(p.encode()) for p in pieces], 0))
    n_a, n_b = (np.diff(np.r_[0, np.searchsorted(np.cumsum(s), piece_ends, "right")]) for s in (sizes_a, sizes_b))
    last_a = found.links.owners()
    links = (ids_a[last_a] * len(pair.bytes_b) + ids_b[found.links.columns]).astype(pair.link_type)
    link_ends = np.searchsorted(np.cumsum(sizes_a)[last_a], piece_ends, "right")
    n_links = np.diff(np.r_[0, link_ends])
    text, group_ends = group_texts(ids_a, ids_b, found)
    text_ends = np.r_[0, group_ends][link_ends].tolist()
    piece_texts = [text[a:b] for a, b in zip([0, *text_ends], text_ends)]
    out = []
    for keys in owners:
        if not len(keys) or not kept[keys].all():
            out.append((0, 0, 0, b"", b""))
            continue
        own = links[ranges(link_ends[keys] - n_links[keys], n_links[keys])]
        out.append((int(n_a[keys].sum()), int(n_b[keys].sum()), len(own), own.tobytes(),
                    b"".join(map(piece_texts.__getitem__, keys.tolist()))[:-1]))
    return out


def _paths(byte_level_path: str | None, piece_path: str | None) -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR", "")
    return byte_level_path or os.path.join(folder, BYTE_LEVEL), piece_path or os.path.join(folder, PIECES)


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, links binary, groups string"
_pairs: dict[tuple[str, str], TokenizerPair] = {}


def aligned_texts(docs: DataFrame, byte_level_path: str | None = None, piece_path: str | None = None,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every text under two tokenizers, and how they correspond.

    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups.  ``links`` holds one
    number per pair of tokens that end together (``TokenizerPair.link_type``): the
    first id times the size of the second vocabulary, plus the second id.  ``groups`` lists
    the ids of each group, such as ``a1,a2|b1;a3|b2,b3``.  A space is put before
    each text.  Null and empty texts, and texts that a tokenizer changes, have no
    tokens.  Repeated rows are aligned each on their own.
    """
    paths = _paths(byte_level_path, piece_path)
    names = [f.split()[0] for f in ALIGNED.split(", ")]
    types = [pa.int64()] * 4 + [pa.binary(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        pair = _pairs.get(paths) or _pairs.setdefault(paths, TokenizerPair(*paths))

        def block(ids: list, texts: list[str]) -> pa.RecordBatch:
            columns = zip(*align_block(pair, texts))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([ids, *columns], types)], names)

        for batch in batches:
            ids, texts, size = [], [], 0
            for key, value in zip(batch["doc_id"], batch["text"]):
                ids.append(key.as_py())
                texts.append(value.as_py() or "")
                size += len(texts[-1])
                if size >= SLICE_CHARS:
                    yield block(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield block(ids, texts)

    return docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).mapInArrow(run, ALIGNED)


def link_counts(aligned: DataFrame, link_type: str) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``link`` and ``n``.

    Tokens that end together hold the same bytes as far as the shorter one goes, so
    there are at most as many pairs as the two vocabularies have bytes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.frombuffer(b"".join(v.as_py() for v in batch["links"]), link_type)
            found, n = np.unique(links, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n, pa.int64())], ["link", "n"])

    return aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def with_link_counts(aligned: DataFrame, byte_level_path: str | None = None,
                     piece_path: str | None = None) -> DataFrame:
    """``aligned``, a stored table, with ``n_links``, with ``n_best``, the links that
    are the most frequent one of their second id, and with ``count_sum``, the sum of
    all links' counts.

    The counts are broadcast; ``link_counts`` says why their number is bounded.
    """
    pair = TokenizerPair(*_paths(byte_level_path, piece_path))
    link_type, n_pieces = pair.link_type, len(pair.bytes_b)
    counts = link_counts(aligned, link_type).toArrow().sort_by("link")
    link, n = counts["link"].to_numpy(), counts["n"].to_numpy()
    highest = np.zeros(n_pieces, np.int64)
    np.maximum.at(highest, link % n_pieces, n)
    shared = aligned.sparkSession.sparkContext.broadcast((link, n, n == highest[link % n_pieces]))

    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        link, n, best = shared.value
        for batch in batches:
            out = []
            for value in batch:
                at = np.searchsorted(link, np.frombuffer(value.as_py() or b"", link_type).astype(np.int64))
                out.append({"n_links": len(at), "n_best": int(best[at].sum()), "count_sum": int(n[at].sum())})
            yield pa.array(out, pa.struct([(f, pa.int64()) for f in ("n_links", "n_best", "count_sum")]))

    found = F.arrow_udf(look_up, "n_links long, n_best long, count_sum long")("links")
    return aligned.withColumn("found", found).select(*[c for c in aligned.columns if c != "links"], "found.*")
