"""Language identification with interpolated Kneser-Ney character models.

Each language has one model over the letters of its texts.  The n-grams of all
models lie in sorted hash arrays, with one column of log probabilities per
language, so a whole batch of texts is scored by binary search.  A text gets the
language with the lowest cross-entropy per character; a temperature fitted on
labelled texts turns the differences into a probability, and a text that fits
even its best language badly is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.llm.sampling import labelled_sample

UNKNOWN = "und"
EDGE = 1  # stands between texts and is never scored
SPACE = 32
SLICE_CHARS = 2_000_000
# Odd 64-bit multipliers of an n-gram's characters, last character first.
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                        0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """A flag per code point, made once in each Python worker."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def letter_stream(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case letters of all texts as code points, runs of other
    characters as one space and ``order`` edges before each text; and the number
    of the text that each character belongs to."""
    edge = chr(EDGE) * order
    texts = [t.lower() for t in texts]
    joined = edge + edge.join(texts)
    chars = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")
    sizes = np.array([len(t) for t in texts], np.int64) + order
    owner = np.repeat(np.arange(len(texts)), sizes)
    head = np.zeros(len(chars), bool)
    starts = np.cumsum(sizes) - sizes
    for k in range(order):
        head[starts + k] = True
    chars = np.where(head, EDGE, np.where(_is_letter()[chars], chars, SPACE)).astype(np.uint64)
    keep = np.r_[True, (chars[1:] != SPACE) | (chars[:-1] != SPACE)]
    return chars[keep], owner[keep]


def gram_hashes(chars: np.ndarray, order: int) -> list[np.ndarray]:
    """``hashes[n][i]``: hash of the ``n`` characters that end at ``i``."""
    hashes = [np.zeros(len(chars), np.uint64)]
    for n in range(order):
        shifted = np.r_[np.zeros(min(n, len(chars)), np.uint64), chars[:max(0, len(chars) - n)]]
        hashes.append(hashes[-1] + shifted * MULTIPLIERS[n])
    return hashes


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(table, keys)
    at[at == len(table)] = 0
    return at, table[at] == keys


@dataclass
class LanguageModels:
    """Log probabilities of n-grams (``grams[n]``, ``scores[n]``) and backoff
    weights of contexts (``contexts[n]``, ``backoffs[n]``) for each language."""

    languages: list[str]
    order: int
    grams: list[np.ndarray] = field(default_factory=list)
    scores: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoffs: list[np.ndarray] = field(default_factory=list)
    unseen: float = 0.0
    temperature: float = 10.0
    limits: np.ndarray | None = None

    @classmethod
    def fit(cls, languages: list[str], grams: np.ndarray, counts: np.ndarray) -> LanguageModels:
        """``grams``: distinct n-grams of the highest order as rows of code
        points; ``counts[i, l]``: how often gram ``i`` occurs in language ``l``."""
        order = grams.shape[1]
        self = cls(languages, order, *([None] * (order + 1) for _ in range(4)))
        levels = []
        counts = counts.astype(np.float64)
        for n in range(order, 0, -1):
            levels.append((n, grams, counts))
            # Kneser-Ney: a shorter gram counts the different characters before it.
            keys = _hash_rows(grams[:, 1:])
            unique, first, where = np.unique(keys, return_index=True, return_inverse=True)
            shorter = np.zeros((len(unique), counts.shape[1]))
            np.add.at(shorter, where, (counts > 0).astype(np.float64))
            grams, counts = grams[first][:, 1:], shorter
        size = max(1, len(levels[-1][1]))
        self.unseen = -np.log(size + 1.0)
        for n, rows, count in reversed(levels):
            keys = _hash_rows(rows)
            context, where = np.unique(_hash_rows(rows[:, :-1]), return_inverse=True)
            total = np.zeros((len(context), count.shape[1]))
            kinds = np.zeros_like(total)
            np.add.at(total, where, count)
            np.add.at(kinds, where, (count > 0).astype(np.float64))
            once, twice = (count == 1).sum(0), (count == 2).sum(0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
            backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            if n == 1:
                lower = np.full(count.shape, np.exp(self.unseen))
            else:
                at, _ = _find(self.grams[n - 1], _hash_rows(rows[:, 1:]))
                lower = np.exp(self.scores[n - 1][at])
            seen = np.maximum(count - discount, 0) / np.maximum(total[where], 1)
            by_key = np.argsort(keys)
            self.grams[n] = keys[by_key]
            self.scores[n] = np.log(seen + backoff[where] * lower)[by_key].astype(np.float32)
            self.contexts[n], self.backoffs[n] = context, np.log(backoff).astype(np.float32)
        return self

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the mean negative log probability of a
        character, and the number of letters of each text."""
        chars, owner = letter_stream(texts, self.order)
        hashes = gram_hashes(chars, self.order)
        at = np.flatnonzero(chars != EDGE)
        score = np.zeros((len(at), len(self.languages)), np.float32)
        left = np.arange(len(at))
        for n in range(self.order, 0, -1):
            where, found = _find(self.grams[n], hashes[n][at[left]])
            score[left[found]] += self.scores[n][where[found]]
            left = left[~found]
            # The context: the n-1 characters that end just before.
            where, found = _find(self.contexts[n], hashes[n - 1][at[left] - 1])
            score[left[found]] += self.backoffs[n][where[found]]
        score[left] += np.float32(self.unseen)
        sums = np.zeros((len(texts), len(self.languages)))
        of = owner[at]
        if len(of):
            starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            sums[of[starts]] = np.add.reduceat(score, starts, axis=0, dtype=np.float64)
        size = np.bincount(of, minlength=len(texts))
        letters = np.bincount(of[chars[at] != SPACE], minlength=len(texts))
        return -sums / np.maximum(size, 1)[:, None], letters

    def calibrate(self, texts: list[str], truth: list[str]) -> None:
        """Fit the temperature and the rejection limits on labelled texts."""
        entropy, letters = self.cross_entropies(texts)
        true = np.array([self.languages.index(t) for t in truth])
        entropy, true = entropy[letters > 0], true[letters > 0]
        if not len(true):
            return
        doubt = 1.0 / (len(true) + 2)  # keeps probabilities below 1 when all are right

        def loss(t: float) -> float:
            z = -t * (entropy - entropy.min(1, keepdims=True))
            wanted = (1 - doubt) * z[np.arange(len(true)), true] + doubt * z.mean(1)
            return float(np.mean(np.log(np.exp(z).sum(1)) - wanted))
        self.temperature = min((2.0 ** k for k in range(-2, 9)), key=loss)
        own = entropy[np.arange(len(true)), true]
        self.limits = np.array([
            np.median(own[true == i]) * 1.5 if (true == i).any() else np.inf
            for i in range(len(self.languages))])

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, probability and rejection of each text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        entropy, letters = self.cross_entropies(texts)
        best = entropy.argmin(1)
        z = np.exp(-self.temperature * (entropy - entropy.min(1, keepdims=True)))
        blank = letters == 0
        limits = self.limits if self.limits is not None else np.full(len(self.languages), np.inf)
        names = [UNKNOWN if b else self.languages[i] for b, i in zip(blank, best)]
        return (names, np.where(blank, 0.0, 1.0 / z.sum(1)),
                blank | (entropy.min(1) > limits[best]))


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hashes of n-grams given as rows of code points."""
    n = rows.shape[1]
    return (rows.astype(np.uint64) * MULTIPLIERS[:n][::-1]).sum(1, dtype=np.uint64)


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    block, size = [], 0
    for value in texts:
        block.append(value.as_py() or "")
        size += len(block[-1])
        if size >= SLICE_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def train_language_models(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          lang: str = "lang", order: int = 4,
                          docs_per_language: int = 1500) -> LanguageModels:
    """Models of all languages in ``docs``, from at most ``docs_per_language``
    labelled texts each; n-grams are counted by Spark.  Every fifth text of the
    sample calibrates the models and is not counted."""
    sample = labelled_sample(docs.filter(F.col(text).isNotNull()), docs, doc_id, text, lang, docs_per_language)
    fold = F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(5))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch["label"].to_pylist(), object)
            texts = [v or "" for v in batch["text"].to_pylist()]
            for label in sorted(set(labels)):
                chars, _ = letter_stream([t for t, own in zip(texts, labels) if own == label], order)
                rows = np.lib.stride_tricks.sliding_window_view(chars, order)
                rows = rows[rows[:, -1] != EDGE]
                _, first, count = np.unique(_hash_rows(rows), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "label": pa.array([label] * len(first), pa.string()),
                    "gram": pa.array(list(rows[first].astype(np.int32)), pa.list_(pa.int32())),
                    "n": pa.array(count, pa.int64())})

    counted = (sample.filter(fold != 0).select("label", "text")
               .mapInArrow(grams, "label string, gram array<int>, n bigint")
               .groupBy("label", "gram").agg(F.sum("n").alias("n")).toPandas())
    if counted.empty:
        return LanguageModels([], order)
    languages = sorted(counted["label"].unique())
    rows = np.stack(counted["gram"].to_numpy()).astype(np.uint64)
    _, first, where = np.unique(_hash_rows(rows), return_index=True, return_inverse=True)
    counts = np.zeros((len(first), len(languages)))
    counts[where, np.searchsorted(languages, counted["label"].to_numpy(str))] = counted["n"]
    models = LanguageModels.fit(languages, rows[first], counts)
    held = sample.filter((fold == 0) & F.col("label").isin(languages)).select("label", "text").toPandas()
    models.calibrate(held["text"].tolist(), held["label"].tolist())
    return models


def identify_language(docs: DataFrame, models: LanguageModels, text: str | Column = "text") -> Column:
    """A struct column (lang, score, rejected) for whole texts.

    A null text or one without letters gets ``und`` with score 0 and is
    rejected; so does every text when the models know no language.  Rejected
    texts otherwise keep their nearest language, for callers that need one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores, rejected = [], [np.zeros(0)], [np.zeros(0, bool)]
            for block in _blocks(batch):
                found = shared.value.predict(block)
                names += found[0]
                scores.append(found[1])
                rejected.append(found[2])
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate(scores), pa.float64()),
                 pa.array(np.concatenate(rejected), pa.bool_())], ["lang", "score", "rejected"])

    return F.arrow_udf(run, "lang string, score double, rejected boolean")(text)
