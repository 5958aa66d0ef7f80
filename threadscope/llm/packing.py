"""Packing of token ids into rows of fixed length.

Documents are tokenized and collected until a buffer of tokens is full; the
buffer is then packed best-fit-decreasing: the longest piece first, each into
the row with the least room that still fits it, which a segment tree over the
room left finds in logarithmic time.  Documents longer than a row are cut into
whole rows and a rest, so no token is lost.  Buffers lie within one task, so
packing needs no shuffle.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from threadscope.llm.archives import open_store
from threadscope.llm.bpe import WORD_PATTERN, BytePairEncoder, BytePairTable
from threadscope.llm.tables import written

PACKED_SCHEMA = ("doc_ids array<long>, pieces array<int>, cu_seqlens array<int>, "
                 "input_ids binary, position_ids binary")


class RoomTree:
    """Open rows by the room left in them."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.open = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.size
        while node:
            self.open[node] += 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, row) of the tightest row with ``need`` room."""
        node = need + self.size
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.size
        while node:
            self.open[node] -= 1
            node >>= 1
        return room, self.rows[room].pop()


def best_fit_decreasing(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece numbers whose sizes add up to at most ``length``."""
    tree, rows = RoomTree(length), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        need = int(sizes[piece])
        found = tree.take(need)
        if found is None:
            found = length, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(piece)
        if room > need:
            tree.add(room - need, row)
    return rows


def pack(docs: list[tuple[int, np.ndarray]], length: int, pad: int, dtype: str) -> pa.RecordBatch:
    """Rows of ``PACKED_SCHEMA`` for (doc_id, ids) pairs; ids and positions are
    little-endian integers of type ``dtype``."""
    pieces = [(i, n, ids[at:at + length]) for i, ids in docs
              for n, at in enumerate(range(0, len(ids), length))]
    rows = best_fit_decreasing(np.fromiter((len(p[2]) for p in pieces), np.int64, len(pieces)), length)
    out = []
    for row in rows:
        segments = [pieces[i] for i in row]
        ends = np.cumsum([0, *(len(s[2]) for s in segments)])
        ids = np.full(length, pad, dtype)
        ids[:ends[-1]] = np.concatenate([s[2] for s in segments])
        starts = np.r_[ends, length] if ends[-1] < length else ends
        positions = (np.arange(length) - np.repeat(starts[:-1], np.diff(starts))).astype(dtype)
        out.append(([s[0] for s in segments], [s[1] for s in segments], ends.tolist(),
                    ids.tobytes(), positions.tobytes()))
    names = [f.split()[0] for f in PACKED_SCHEMA.split(", ")]
    types = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, types)], names)


class PlainEncoder:
    """Ids of texts in which strings of special tokens are plain text."""

    # The library's word pattern runs out of stack on longer white space.
    LONG_SPACE = re.compile(r"\s{5000}")

    def __init__(self, table: BytePairTable):
        special = {*table.special.values()}
        ranks = {piece: i for i, piece in enumerate(table.pieces) if i not in special}
        self.fast = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.steady = BytePairEncoder(table, special=False)

    def encode(self, text: str) -> np.ndarray:
        if self.LONG_SPACE.search(text):
            return self.steady.encode([text])[0]
        return self.fast.encode_to_numpy(text, disallowed_special=())


def packed_token_rows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      tokenizer_path: str | None = None, length: int = 2048,
                      buffer_tokens: int = 4_000_000) -> DataFrame:
    """Fixed-length rows of token ids for training.

    Each row holds pieces of documents: their ids, the number of each piece
    within its document, the cumulative piece lengths, the token ids and the
    positions, which start again at 0 in every piece.  The rest of a row is
    padding with the first id after the vocabulary's pieces.  Null and empty texts
    have no tokens and appear in no row.  The tokenizer is a byte-level BPE file
    whose ids follow the order of its merges.
    """
    table = BytePairTable(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    shared = docs.sparkSession.sparkContext.broadcast(table)
    pad = len(table.pieces) - len(table.special)
    dtype = "<u2" if max(pad, length) < 1 << 16 else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PlainEncoder(shared.value)
        held, size = [], 0
        for batch in batches:
            for key, value in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(value.as_py() or "").astype(dtype)
                held.append((key.as_py(), ids))
                size += len(ids)
                if size >= buffer_tokens:
                    yield pack(held, length, pad, dtype)
                    held, size = [], 0
        yield pack(held, length, pad, dtype)

    return docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).mapInArrow(run, PACKED_SCHEMA)


def write_packed(packed: DataFrame, folder: str) -> DataFrame:
    """Write packed rows as binary files for a training loader; returns their index.

    A task's rows fill three files: the matrix of ids and the matrix of positions
    (``.ids`` and ``.positions``, rows one after another, as in ``packed``) and the
    cumulative piece lengths of all rows (``.segments``, 32-bit little-endian).  The
    index, also stored as a table, has one line per row: the files' common ``path``,
    the ``row`` in both matrices, the place (``segments_at``, in numbers) and number
    of its lengths, and the documents' ids and pieces.  Each task names its own
    files, so those of lost or repeated tasks are in no index.
    """
    schema = "path string, row long, segments_at long, n_segments int, doc_ids array<long>, pieces array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name, row, at = uuid.uuid4().hex, 0, 0
        ids, positions, segments = (store.open_output_stream(f"{root}/{name}.{kind}", compression=None)
                                    for kind in ("ids", "positions", "segments"))
        with ids, positions, segments:
            while batch is not None:
                lengths = batch["cu_seqlens"]
                for sink, column in ((ids, "input_ids"), (positions, "position_ids")):
                    for value in batch[column]:
                        sink.write(value.as_buffer())
                segments.write(lengths.flatten().to_numpy().astype("<i4").tobytes())
                sizes = lengths.value_lengths().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{name}"] * batch.num_rows), pa.array(np.arange(row, row + batch.num_rows)),
                     pa.array(at + np.cumsum(sizes) - sizes, pa.int64()), pa.array(sizes, pa.int32()),
                     batch["doc_ids"], batch["pieces"]], [f.split()[0] for f in schema.split(", ")])
                row, at = row + batch.num_rows, at + int(sizes.sum())
                batch = next(batches, None)

    return written(packed.mapInArrow(run, schema), "packed_index")


def read_packed(index: DataFrame, length: int, dtype: str = "<u2") -> DataFrame:
    """The rows that an index of ``write_packed`` lists, as ``packed_token_rows`` gives them."""
    size = length * np.dtype(dtype).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                store, name = open_store(r["path"])

                def part(kind: str, at: int, n: int) -> bytes:
                    with store.open_input_file(f"{name}.{kind}") as file:
                        return file.read_at(n, at)

                lengths = np.frombuffer(part("segments", 4 * r["segments_at"], 4 * r["n_segments"]), "<i4")
                out.append({"doc_ids": r["doc_ids"], "pieces": r["pieces"], "cu_seqlens": lengths.tolist(),
                            "input_ids": part("ids", r["row"] * size, size),
                            "position_ids": part("positions", r["row"] * size, size)})
            if out:
                yield pa.RecordBatch.from_pylist(out, pa.schema([
                    ("doc_ids", pa.list_(pa.int64())), ("pieces", pa.list_(pa.int32())),
                    ("cu_seqlens", pa.list_(pa.int32())), ("input_ids", pa.binary()), ("position_ids", pa.binary())]))

    return index.mapInArrow(run, PACKED_SCHEMA)
