"""Classes of near-duplicate texts by an exact Jaccard join on word shingles.

The join works on distinct sets, each named by a hash, and loses no pair:

1. Linked sets share at least three quarters of their shingles, so of any set's
   first shingles in hash order a known number must occur in some other set.
   Counting shingles once over the whole corpus leaves only sets that have that
   many, which are few.
2. Their shingles are ordered by frequency, the rarest first.  Linked sets meet in
   a shingle of their prefixes (large sets), or in a pair of shingles of slightly
   longer prefixes (small sets); the boundary is where writing pairs costs more
   than scanning lists.  Sets that meet, directly or through others, form groups.
3. Within a group, blocks of sets are compared by the inverted lists of their
   shingles, which count all overlaps at once.  Only links that connect a block's
   sets leave the task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadscope.llm.components import connected_components
from threadscope.llm.shingles import mix, shingle_sets
from threadscope.llm.tables import written
from threadscope.llm.words import text_slices

PERCENT = 75
# Share of each set's shingles, in hash order, that the first step looks at.
LOOKED_AT = 0.4
# Shingles of the corpus for each part in which they are counted in memory.
PART_SHINGLES = 16_000_000
BLOCK_SETS = 256
LIST_CHUNK = 4096
# Cost of scanning one entry of an inverted list, in written keys.
SCAN_COST = 0.005


def least_overlap(n: np.ndarray) -> np.ndarray:
    """Shingles that a set of ``n`` shares at least with any set linked to it."""
    return -(-PERCENT * n // 100)


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit name of a set, never 0 or 1."""
    total = np.r_[shingles, np.uint64(len(shingles))].sum(dtype=np.uint64)
    return int(mix(np.array([total ^ np.uint64(len(shingles) << 1)]))[0].astype(np.int64)) | 2


def _with_sets(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, shingle sets) for slices of a batch with a binary text column."""
    at = 0
    for block in text_slices(batch["text"]):
        yield at, shingle_sets(block)
        at += len(block)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, sets in _with_sets(batch):
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"].slice(at, len(sets)),
                "row": batch["row"].slice(at, len(sets)),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())})


# Step 1: sets whose shingles occur elsewhere

# Packed arrays over sets.  Rows with ``sizes`` hold shingles (``values``), so many
# of each set; the others hold counts (``values``) and the counts that are needed.
COUNT_SCHEMA = "part int, nodes binary, values binary, needs binary, sizes binary"


def _packed_row(part: int, nodes: np.ndarray, values: np.ndarray, needs: np.ndarray | None = None,
                sizes: np.ndarray | None = None) -> dict:
    def pack(array: np.ndarray | None) -> bytes | None:
        return None if array is None else array.astype(np.int32).tobytes()
    return {"part": part, "nodes": nodes.astype(np.int64).tobytes(), "values": values.tobytes(),
            "needs": pack(needs), "sizes": pack(sizes)}


def _record(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([
        ("part", pa.int32()), ("nodes", pa.binary()), ("values", pa.binary()), ("needs", pa.binary()),
        ("sizes", pa.binary())]))


def _first_shingles(parts: int):
    """Shingles of many sets as packed rows, one for each slice and part.

    Shingles that several sets of a slice share are counted at once; they go out
    a single time, under the two names 0 and 1 that stand for "several sets"."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _with_sets(batch):
                known = {set_key(s): s for s in sets if len(s)}
                if not known:
                    continue
                names = np.array(list(known), np.int64)
                n = np.fromiter(map(len, known.values()), np.int64, len(known))
                spare = n - least_overlap(n)
                # Rounded down: a set of 3 that looked at 2 would miss its link to one of 4.
                looked = np.maximum(spare + 1, np.floor(LOOKED_AT * n).astype(np.int64))
                flat = np.concatenate([s[:p] for s, p in zip(known.values(), looked)])
                owner = np.repeat(np.arange(len(names)), looked)
                distinct, where, count = np.unique(flat, return_inverse=True, return_counts=True)
                often = count[where] > 1
                rows = [_packed_row(int(names[0] % parts), names,
                                    np.bincount(owner[often], minlength=len(names)).astype(np.int32),
                                    looked - spare)]
                several = distinct[count > 1]
                flat = np.concatenate([several, several, flat[~often]])
                owner = np.concatenate([np.zeros(len(several), np.int64), np.ones(len(several), np.int64),
                                        names[owner[~often]]])
                part = ((flat & np.uint64(0xFFFFFFFF)) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                flat, owner, part = (flat[order] >> np.uint64(32)).astype(np.uint32), owner[order], part[order]
                cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else []
                for a, b in zip(cuts, cuts[1:]):
                    starts = np.flatnonzero(np.r_[True, owner[a + 1:b] != owner[a:b - 1]])
                    rows.append(_packed_row(int(part[a]), owner[a:b][starts], flat[a:b],
                                            sizes=np.diff(np.r_[starts, b - a])))
                yield _record(rows)
    return run


def _shared_counts(parts: int):
    """For the shingles of one part, how many of each set's occur in other sets."""
    def run(table: pa.Table) -> pa.Table:
        nodes, values, needs, flat, owner = [], [], [], [], []
        for row in table.to_pylist():
            names = np.frombuffer(row["nodes"], np.int64)
            if row["sizes"] is not None:
                flat.append(np.frombuffer(row["values"], np.uint32))
                owner.append(np.repeat(names, np.frombuffer(row["sizes"], np.int32)))
            else:
                nodes.append(names)
                values.append(np.frombuffer(row["values"], np.int32))
                needs.append(np.frombuffer(row["needs"], np.int32))
        if flat:
            flat, owner = np.concatenate(flat), np.concatenate(owner)
            order = np.argsort(flat, kind="stable")
            flat, owner = flat[order], owner[order]
            starts = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
            shared = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts)
            found, count = np.unique(owner[np.repeat(shared, np.diff(np.r_[starts, len(flat)]))], return_counts=True)
            nodes.append(found)
            values.append(count.astype(np.int32))
            needs.append(np.zeros(len(found), np.int32))
        nodes, values, needs = map(np.concatenate, (nodes, values, needs))
        part = nodes % parts
        rows = [_packed_row(int(p), nodes[part == p], values[part == p], needs[part == p])
                for p in np.unique(part)]
        return pa.Table.from_batches([_record(rows)])
    return run


def _enough(table: pa.Table) -> pa.Table:
    columns = [np.concatenate([np.frombuffer(v, t) for v in table[c].to_pylist()])
               for c, t in (("nodes", np.int64), ("values", np.int32), ("needs", np.int32))]
    nodes, where = np.unique(columns[0], return_inverse=True)
    total = np.bincount(where, columns[1], minlength=len(nodes))
    need = np.zeros(len(nodes), np.int64)
    np.maximum.at(need, where, columns[2])
    return pa.table({"node": pa.array(nodes[(total >= need) & (need > 0)], pa.int64())})


def sets_with_company(texts: DataFrame, n_shingles: int) -> DataFrame:
    """Names of the sets that may have a linked set, from a table of ``text`` with
    ``n_shingles`` shingles in all."""
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_shingles // PART_SHINGLES)
    return (texts.mapInArrow(_first_shingles(parts), COUNT_SCHEMA)
            .groupBy("part").applyInArrow(_shared_counts(parts), COUNT_SCHEMA)
            .groupBy("part").applyInArrow(_enough, "node long"))


# Step 2: groups of sets that meet

def meeting_groups(sets: DataFrame) -> DataFrame:
    """(node, component) of the sets (node, n, shingles) that meet another one."""
    entries = sets.select("node", "n", F.explode("shingles").alias("s"))
    lists = entries.groupBy("s").agg(F.count(F.lit(1)).alias("df"))
    length = lists.agg(F.sum(F.col("df") * F.col("df")) / F.sum("df")).first()[0] or 1.0
    # With a prefix of p shingles a set writes p keys and scans p lists, or
    # writes (p + 1) p / 2 pairs.
    boundary = int(2 * (1 + SCAN_COST * length)) - 1
    spare = F.col("n") - F.ceil(F.col("n") * PERCENT / 100)
    rarest = Window.partitionBy("node").orderBy("df", "s")
    prefix = (entries.join(lists, "s").withColumn("place", F.row_number().over(rarest))
              .withColumn("spare", spare).filter(F.col("place") <= F.col("spare") + 2))
    prefixes = prefix.groupBy("node", "spare").agg(
        F.array_sort(F.collect_list(F.struct("place", "df", "s"))).alias("p"))
    single = F.transform(F.filter(F.slice("p", F.lit(1), F.col("spare") + 1), lambda x: x["df"] > 1),
                         lambda x: F.xxhash64(x["s"]))
    double = F.flatten(F.transform("p", lambda x: F.transform(
        F.filter("p", lambda y: (y["place"] > x["place"]) & (x["df"] > 1) & (y["df"] > 1)),
        lambda y: F.xxhash64(F.least(x["s"], y["s"]), F.greatest(x["s"], y["s"])))))
    # A linked set's size, and so its prefix, differs by a third at most; sets near
    # the boundary write both kinds of keys.
    keys = (F.when(F.col("spare") + 1 > boundary * 4 / 3 + 1, single)
            .when(F.col("spare") + 1 < boundary * 3 / 4 - 1, double).otherwise(F.concat(single, double)))
    met = prefixes.select("node", F.explode(F.array_distinct(keys)).alias("key"))
    first = met.groupBy("key").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("c")).filter("c > 1")
    return connected_components(met.join(first, "key").select(F.col("node").alias("a"), "b"))


# Step 3: links within groups

def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Numbers of common shingles of all pairs, from the shingles' lists."""
    def flat(sets):
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    (a, rows_a), (b, rows_b) = flat(left), flat(right)
    common = np.intersect1d(a, b)
    at_a, at_b = np.searchsorted(common, a), np.searchsorted(common, b)
    keep_a = (at_a < len(common)) & np.isin(a, common)
    keep_b = (at_b < len(common)) & np.isin(b, common)
    at_a, rows_a, at_b, rows_b = at_a[keep_a], rows_a[keep_a], at_b[keep_b], rows_b[keep_b]
    order_a, order_b = np.argsort(at_a, kind="stable"), np.argsort(at_b, kind="stable")
    at_a, rows_a, at_b, rows_b = at_a[order_a], rows_a[order_a], at_b[order_b], rows_b[order_b]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), LIST_CHUNK):
        lists = []
        for at, rows, n in ((at_a, rows_a, len(left)), (at_b, rows_b, len(right))):
            i, j = np.searchsorted(at, [start, start + LIST_CHUNK])
            matrix = np.zeros((n, LIST_CHUNK), np.float32)
            matrix[rows[i:j], at[i:j] - start] = 1
            lists.append(matrix)
        total += lists[0] @ lists[1].T
    return total


def _linked(rows: list[dict]) -> list[tuple[int, int, int]]:
    """(node, first linked node of its tree, links) within one pair of blocks."""
    sides = [[r for r in rows if r["block"] == b] for b in (rows[0]["i"], rows[0]["j"])]
    if not sides[0] or not sides[1]:
        return []
    sets = [[np.frombuffer(r["packed"], np.uint64) for r in side] for side in sides]
    inter = _overlaps(*sets).astype(np.int64)
    n = [np.array([len(s) for s in side]) for side in sets]
    links = 100 * inter >= PERCENT * (n[0][:, None] + n[1][None, :] - inter)
    same = rows[0]["i"] == rows[0]["j"]
    if same:
        np.fill_diagonal(links, False)
    copies = [np.array([r["copies"] for r in side]) for side in sides]
    names = [r["node"] for side in sides[:2 - same] for r in side]
    partners = [links @ copies[1]] + ([] if same else [copies[0] @ links])
    root = list(range(len(names)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    offset = 0 if same else len(sides[0])
    for a, b in zip(*np.nonzero(links)):
        a, b = find(int(a)), find(int(b) + offset)
        root[max(a, b)] = min(a, b)
    return [(name, names[find(i)], int(c)) for i, (name, c) in enumerate(zip(names, np.concatenate(partners))) if c]


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def result(rows: list[dict]) -> pa.RecordBatch:
        found = _linked(rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], ["a", "b", "links"])

    held, key = [], None
    for batch in batches:
        for row in batch.to_pylist():
            own = row["component"], row["i"], row["j"]
            if own != key and held:
                yield result(held)
                held = []
            key = own
            held.append(row)
    if held:
        yield result(held)


def links_within(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, b, links): for each linked set a connected one and its number of links
    within a pair of blocks."""
    blocks = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    members = (groups.join(blocks, "component")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
               .join(sets.select("node", "packed", "copies"), "node"))
    pairs = (members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}))
    return (pairs.select("component", "i", "j", "block", "node", "packed", "copies")
            .repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
            .mapInArrow(_join_blocks, "a long, b long, links long"))


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, sets in _with_sets(batch):
            part = batch.slice(at, len(sets))
            yield pa.RecordBatch.from_pydict({
                "node": part["node"], "copies": part["copies"],
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "packed": pa.array([s.tobytes() for s in sets], pa.binary()),
                "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})


# Rows are named by a hash of id and text, as an id may stand for several texts and
# a row may be repeated.

def _row_name(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text).cast("binary")).alias("row")


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = np.unique(batch["row"].to_numpy(), return_index=True)[1]
        yield batch if len(first) == batch.num_rows else batch.take(pa.array(np.sort(first)))


def _one_each(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """``rows`` joined with ``chosen`` by ``row``, one for each name.

    Repeats within a batch go before the shuffle, so a row that makes up much of
    the corpus does not gather in one task."""
    return rows.mapInArrow(_without_repeats, rows.schema).join(chosen, "row").dropDuplicates(["row"])


def _classes(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(id, row, n_shingles, component, component_id, n_links) for every row of ``docs``;
    ``component`` names the class, and is null for texts without words."""
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"), _row_name(doc_id, text))
    signed = written(texts.mapInArrow(_signatures, "id long, row long, n_shingles long, node long"), "set_names")
    nodes = signed.filter("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"))
    n_shingles = signed.agg(F.sum("n_shingles")).first()[0] or 0
    chosen = nodes.join(sets_with_company(texts.select("text"), n_shingles), "node").select("row", "node", "copies")
    sets = written(_one_each(texts.select("row", "text"), chosen).select("node", "copies", "text").mapInArrow(
        _full_sets, "node long, copies long, n long, packed binary, shingles array<long>"), "shingle_sets")
    links = written(links_within(sets, meeting_groups(sets)), "set_links")
    components = connected_components(links.select("a", "b"))
    counts = links.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    named = (nodes.join(components, "node", "left").join(counts, "node", "left")
             .select("node", "id", "copies", "links", F.coalesce("component", "node").alias("component")))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component", "component_id", (
        F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return signed.join(named, "node", "left").select(
        "id", "row", "n_shingles", "component", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for every row of ``docs``.

    Two texts are linked when their sets of five-word shingles have a Jaccard
    similarity of at least 0.75; ``component_id`` is the smallest id reachable by
    links.  ``n_links`` counts the rows linked directly, copies and repeated rows
    included.  Shorter texts are one shingle; null and blank ones have none and no
    links.  Different texts under one id are classed each by itself.  Shingles, sets
    and rows are compared by 64-bit hashes.
    """
    return _classes(docs, doc_id, text).select(
        F.col("id").alias(doc_id), "n_shingles", "component_id", "n_links")


def one_of_each_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs``, with the smallest id, for each class of near duplicates.

    Texts without words are in no class; of these only repeated rows are dropped.
    """
    first = (_classes(docs, doc_id, text).filter(F.col("id").eqNullSafe(F.col("component_id")))
             .groupBy(F.coalesce("component", "row").alias("class")).agg(F.min("row").alias("row")).select("row"))
    rows = docs.select(_row_name(doc_id, text), F.struct("*").alias("doc"))
    return _one_each(rows, first).select("doc.*")
