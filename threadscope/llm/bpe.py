"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The distinct words of an Arrow batch lie in one flat array of symbols.  Every
round looks up the rank of each adjacent pair by binary search over the sorted
pair keys, takes each word's lowest rank and merges all its occurrences, until
no word holds a known pair.  Results equal those of the ``tokenizers`` library
for the same file.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.words import Numbered

# How byte-level BPE files split a text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.iinfo(np.int32).max
SHIFT = 32
# Texts are taken in slices of about this many characters, which bounds memory.
SLICE_CHARS = 1_000_000


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in the vocabulary file:
    printable Latin-1 characters stand for themselves, the others, in order,
    for code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in plain}
    rest = [b for b in range(256) if b not in set(plain)]
    table.update({chr(256 + i): b for i, b in enumerate(rest)})
    return table


class BytePairTable:
    """A tokenizer file as arrays: sorted pair keys with ranks and merged ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        byte_of = _printable_bytes()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.pieces = [b""] * size
        for token, i in vocab.items():
            self.pieces[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for c, b in byte_of.items():
            self.byte_ids[b] = vocab[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([(vocab[a] << SHIFT) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)  # by rank
        self.special_split = (
            regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
            if self.special else None)

    def text_of(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids."""
        pieces = map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(pieces).decode("utf-8", "replace")

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << SHIFT) | right
        at = np.searchsorted(self.keys, key)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and each word's token count."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        sym = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        rank = self._ranks_with_next(sym, word)
        done_sym, done_word = [], []
        while len(sym):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(sym)])
            lowest = np.minimum.reduceat(rank, starts)
            finished = np.repeat(lowest == NO_RANK, lengths)
            if finished.any():
                done_sym.append(sym[finished])
                done_word.append(word[finished])
                going = ~finished
                sym, word, rank = sym[going], word[going], rank[going]
                lengths, lowest = lengths[lowest != NO_RANK], lowest[lowest != NO_RANK]
                if not len(sym):
                    break
            hit = rank == np.repeat(lowest, lengths)
            at = np.flatnonzero(hit)
            # In a run such as aaaa every second pair merges, from the left.
            run = np.r_[True, (np.diff(at) != 1) | (word[at[1:]] != word[at[:-1]])]
            first = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            sym[at] = self.merged[rank[at]]
            keep = np.ones(len(sym), bool)
            keep[at + 1] = False
            changed = np.zeros(len(sym), bool)
            changed[at] = True
            sym, word, rank, changed = sym[keep], word[keep], rank[keep], changed[keep]
            changed[:-1] |= changed[1:]
            self._refresh(sym, word, rank, np.flatnonzero(changed))
        if not done_sym:
            return np.zeros(0, np.int64), sizes
        ids, owner = np.concatenate(done_sym), np.concatenate(done_word)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(words))

    def _ranks_with_next(self, sym: np.ndarray, word: np.ndarray) -> np.ndarray:
        rank = np.full(len(sym), NO_RANK, np.int32)
        self._refresh(sym, word, rank, np.arange(len(sym)))
        return rank

    def _refresh(self, sym, word, rank, at) -> None:
        rank[at] = NO_RANK
        at = at[at < len(sym) - 1]
        at = at[word[at] == word[at + 1]]
        rank[at] = self.pair_ranks(sym[at], sym[at + 1])


class BytePairEncoder:
    """Encodes lists of texts with a :class:`BytePairTable`.

    A text is cut at its spaces into pieces, and only the distinct pieces of a
    list are split into words and merged.  A key is the piece after a space as
    a string, a piece without a space before it as a 1-tuple, or the id of a
    special token.  Without ``special``, strings of special tokens are plain text.
    """

    # White space around a space belongs together with it, so texts that hold
    # such a run are cut into words first.
    RUN = re.compile(r"\s (?:\s|\Z)")

    def __init__(self, table: BytePairTable, special: bool = True):
        self.table = table
        self.special = table.special if special else {}
        self.words = regex.compile(WORD_PATTERN)

    def _keys(self, text: str) -> list:
        t = self.table
        if not any(s in text for s in self.special):
            return self._plain_keys(text)
        out, at = [], 0
        for m in t.special_split.finditer(text):
            out += self._plain_keys(text[at:m.start()])
            out.append(t.special[m.group()])
            at = m.end()
        return out + self._plain_keys(text[at:])

    def _plain_keys(self, text: str) -> list:
        if self.RUN.search(text):
            return [(w,) for w in self.words.findall(text)]
        keys = text.split(" ")
        keys[0] = (keys[0],)
        return keys

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers."""
        number = Numbered()
        owners = []
        for text in texts:
            keys = self._keys(text)
            owners.append(np.fromiter(map(number.__getitem__, keys), np.int64, len(keys)))
        words, counts, special = [], np.zeros(len(number), np.int64), {}
        for i, key in enumerate(number):
            if isinstance(key, int):
                special[i] = key
                continue
            found = self.words.findall(" " + key if isinstance(key, str) else key[0])
            counts[i] = len(found)
            words += found
        ids, word_sizes = self.table.encode_words([w.encode() for w in words])
        ends = np.r_[0, np.cumsum(word_sizes)][np.cumsum(counts)]
        sizes = np.diff(np.r_[0, ends])
        if special:
            at = list(special)
            ids = np.insert(ids, ends[at], list(special.values()))
            sizes[at] = 1
        ids = ids.astype("<u4")
        starts = np.cumsum(sizes) - sizes
        out = []
        for keys in owners:
            n = sizes[keys]
            ends = np.cumsum(n)
            total = int(ends[-1]) if len(ends) else 0
            out.append(ids[np.arange(total) + np.repeat(starts[keys] - (ends - n), n)])
        return out


def _sliced(texts: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts (null: empty) in lists of bounded total length."""
    block, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        block.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


class Tokenizer:
    """A byte-level BPE tokenizer file, shared with all executors once.

    ``encode`` turns a text column into a binary column of little-endian
    unsigned 32-bit ids, ``decode`` turns such a column back into text.  A null
    or empty text has no ids, null ids decode to an empty text.  Special-token
    strings inside a text become their single id, as the library does.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        self._table = spark.sparkContext.broadcast(BytePairTable(path))

    def encode(self, text: str | Column) -> Column:
        shared = self._table

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = BytePairEncoder(shared.value)
            for batch in batches:
                yield pa.array([ids.tobytes() for block in _sliced(batch)
                                for ids in encoder.encode(block)], pa.binary())

        return F.arrow_udf(run, "binary")(text)

    def decode(self, ids: str | Column) -> Column:
        shared = self._table

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array([shared.value.text_of(v.as_py() or b"") for v in batch], pa.string())

        return F.arrow_udf(run, "string")(ids)

    def encode_and_decode(self, text: str | Column) -> Column:
        """A struct of a text's ``ids``, as ``encode`` gives them, and what ``decode``
        makes of these (``decoded``).

        Two columns, one for each way, would take two Python workers in every task,
        which the executor then keeps.
        """
        shared = self._table

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = BytePairEncoder(shared.value)
            for batch in batches:
                for block in _sliced(batch):
                    found = [ids.tobytes() for ids in encoder.encode(block)]
                    yield pa.StructArray.from_arrays(
                        [pa.array(found, pa.binary()), pa.array(map(shared.value.text_of, found), pa.string())],
                        ["ids", "decoded"])

        return F.arrow_udf(run, "ids binary, decoded string")(text)
