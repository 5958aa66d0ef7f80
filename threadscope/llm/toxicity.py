"""Toxicity of texts by a support vector machine on subsequence string kernels.

Two words are alike in the kernel if they share triples of letters in order,
where every letter skipped inside a triple halves its weight.  So an insult
stays recognisable with letters inserted, doubled or left out.  The machine is
trained on words of labelled texts with a set of landmark words (Nyström
features); its landmarks and weights fold into one weight per letter triple, so
that scoring a word is a sum over its triples.  A text scores as its worst word.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.llm.sampling import labelled_sample
from threadscope.llm.words import Numbered

DECAY = 0.5
# Distances of a triple's second and third letter from its first.
SPANS = [(i, j) for j in range(2, 6) for i in range(1, j)]
CLASSES = 64  # letters are told apart by 64 classes, 0 being the word's edge
MAX_JOINED = 24
SLICE_CHARS = 500_000
LETTERS = re.compile(r"[^\W\d_]+")
SPELLED_OUT = re.compile(r"(?<!\S)(?:[^\W\d_] ){2,}[^\W\d_](?!\S)")


def letter_classes() -> np.ndarray:
    """Class of each code point: ASCII letters have their own, others share 37."""
    table = 27 + np.arange(0x110000) % 37
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    table[ord("^")] = 0
    return table.astype(np.int32)


def word_triples(words: list[str], classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each span the word numbers, the triple codes and the weight."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    text = "".join(f"^{w}^" for w in words)
    chars = classes[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    owner = np.repeat(np.arange(len(words)), sizes)
    for i, j in SPANS:
        at = np.flatnonzero(owner[:-j] == owner[j:]) if len(owner) > j else np.zeros(0, np.int64)
        yield (owner[at], (chars[at] * CLASSES + chars[at + i]) * CLASSES + chars[at + j],
               DECAY ** (j - 2))


def word_norms(words: list[str]) -> np.ndarray:
    """The kernel's norm of each word, as if no triple occurred twice in it."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    total = sum(np.maximum(sizes - j, 0) * DECAY ** (2 * (j - 2)) for _, j in SPANS)
    return np.sqrt(np.maximum(total, 1.0))


def _solve_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """Linear SVM with squared hinge loss by Newton steps; the last column of
    ``x`` is the constant."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        active = y * (x @ w) < 1
        a, b = x[active], weight[active]
        new = np.linalg.solve((a * b[:, None]).T @ a + ridge * np.eye(x.shape[1]),
                              a.T @ (b * y[active]))
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def text_words(text: str) -> list[str]:
    """Tokens of a lower-case text, and words spelled out with spaces."""
    return text.split() + [m.replace(" ", "") for m in SPELLED_OUT.findall(text)]


def token_forms(token: str) -> list[str]:
    """Words in a token: its runs of letters, and all its letters together if
    other characters interrupt them."""
    if token.isalpha():
        return [token]
    runs = LETTERS.findall(token)
    joined = "".join(runs)
    return runs + [joined] if len(runs) > 1 and len(joined) <= MAX_JOINED else runs


def explaining_words(bags: list[list[str]], clean: Counter, n_clean: int, needed: int = 3) -> list[str]:
    """Words that mark toxic texts: rare in clean ones, and chosen one after
    another by how many toxic texts with fewer than ``needed`` chosen words they
    occur in.

    A word must occur in so many toxic texts that, among all words, hardly one
    would do so by chance.
    """
    if not bags:
        return []
    holders = defaultdict(set)
    for i, bag in enumerate(bags):
        for w in bag:
            holders[w].add(i)
    share = len(bags) / max(1, len(bags) + n_clean)
    least = max(3, int(np.ceil(np.log(20.0 * max(1, len(holders))) / -np.log(min(share, 0.9)))))
    queue = [(-len(h), w) for w, h in holders.items()
             if len(h) >= least and clean[w] * len(bags) <= 0.02 * len(h) * n_clean]
    heapq.heapify(queue)
    found, marks = [], np.zeros(len(bags), int)
    while queue:
        gain, word = heapq.heappop(queue)
        left = sum(marks[i] < needed for i in holders[word])
        if left < least:
            continue
        if left < -gain:  # earlier words explain some of its texts
            heapq.heappush(queue, (-left, word))
            continue
        found.append(word)
        marks[list(holders[word])] += 1
    return found


@dataclass
class ToxicityModel:
    """Weight per letter triple, the constant, and the slope and offset that
    turn a text's margin into a probability."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(CLASSES ** 3, np.float32))
    constant: float = -1.0
    slope: float = 1.0
    offset: float = 0.0

    def word_margins(self, words: list[str]) -> np.ndarray:
        total = np.zeros(len(words))
        for owner, codes, weight in word_triples(words, _classes()):
            total += weight * np.bincount(owner, self.weights[codes], minlength=len(words))
        return total / word_norms(words) + self.constant

    def margins(self, texts: list[str]) -> np.ndarray:
        """The highest margin of any word of each text, at least -1."""
        number = Numbered()
        owners = []
        for text in texts:
            tokens = text_words(text.lower())
            owners.append(np.fromiter(map(number.__getitem__, tokens), np.int64, len(tokens)))
        forms = [token_forms(t) for t in number]
        counts = np.fromiter(map(len, forms), np.int64, len(forms))
        values = np.r_[self.word_margins([w for f in forms for w in f]), -1.0]
        worst = np.full(len(forms), -1.0)
        some = np.flatnonzero(counts)
        if len(some):
            starts = (np.cumsum(counts) - counts)[some]
            worst[some] = np.maximum.reduceat(values[:-1], starts)
        return np.array([max(-1.0, worst[o].max()) if len(o) else -1.0 for o in owners])

    def scores(self, texts: list[str]) -> np.ndarray:
        z = np.clip(self.slope * self.margins(texts) + self.offset, -30, 30)
        return 1.0 / (1.0 + np.exp(-z))

    @classmethod
    def fit(cls, texts: list[str], toxic: list[int], landmarks: int = 300, rounds: int = 4,
            ridge: float = 0.01) -> ToxicityModel:
        """Train on labelled texts.

        The positive words are those that explain the toxic texts
        (``explaining_words``).  The negative words are those of clean texts.  Each round
        adds the clean words that come out worst, also as landmarks.
        """
        labels = np.array(toxic, int)
        known: dict[str, str] = {}  # one object per word, however many texts hold it
        bags = [sorted({known.setdefault(w, w) for t in set(text_words(x.lower())) for w in token_forms(t)})
                for x in texts]
        clean = Counter(w for bag, label in zip(bags, labels) if not label for w in bag)
        positive = explaining_words([b for b, t in zip(bags, labels) if t], clean, (labels == 0).sum())
        if not positive or not clean:
            return cls()
        frequent = [w for w, _ in sorted(clean.items(), key=lambda x: (-x[1], x[0])) if w not in positive]
        negative = frequent[:5000]
        marks = positive[:landmarks // 3]
        # The same words with a letter put in between, as writers do to hide them.
        positive = positive + sorted({f"{w[:i]}{c}{w[i:]}" for w in positive if len(w) > 4
                                      for i, c in zip(range(1, len(w)), "xhexhexhexhexhexhexhe")} - set(clean))
        marks += frequent[:landmarks // 3]
        model = cls()
        for _ in range(rounds):
            y = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
            model._train(positive + negative, y, marks, ridge)
            margins = model.word_margins(frequent)
            order = np.argsort(-margins, kind="stable")
            hard = [frequent[i] for i in order[:3000] if margins[i] > -0.9]
            negative = list(dict.fromkeys(negative + hard))
            marks = list(dict.fromkeys(marks + hard[:landmarks // 9]))
        model._calibrate(texts, labels)
        return model

    def _train(self, words: list[str], y: np.ndarray, marks: list[str], ridge: float) -> None:
        codes = np.unique(np.concatenate([c for _, c, _ in word_triples(marks, _classes())]))

        def rows(some: list[str]) -> np.ndarray:
            out = np.zeros((len(some), len(codes)), np.float32)
            for owner, code, weight in word_triples(some, _classes()):
                at = np.searchsorted(codes, code)
                at[at == len(codes)] = 0
                hit = codes[at] == code
                np.add.at(out, (owner[hit], at[hit]), weight)
            out /= word_norms(some).astype(np.float32)[:, None]
            return out

        basis = rows(marks)
        values, vectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
        good = values > 1e-6 * values.max()
        root = vectors[:, good] / np.sqrt(values[good])
        x = np.vstack([(rows(words[i:i + 200]) @ basis.T) @ root for i in range(0, len(words), 200)])
        x = np.hstack([x, np.ones((len(x), 1))])
        balance = np.where(y > 0, np.sqrt((y < 0).sum() / max(1, (y > 0).sum())), 1.0)
        w = _solve_svm(x, y, balance, ridge)
        self.weights = np.zeros(CLASSES ** 3, np.float32)
        self.weights[codes] = basis.T @ (root @ w[:-1])
        self.constant = float(w[-1])

    def _calibrate(self, texts: list[str], labels: np.ndarray) -> None:
        """Logistic fit of the labels on the texts' margins, with targets kept
        off 0 and 1 by the number of texts."""
        margin = np.concatenate([self.margins(texts[i:i + 100]) for i in range(0, len(texts), 100)])
        n1, n0 = labels.sum(), (labels == 0).sum()
        target = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
        x = np.c_[margin, np.ones(len(margin))]
        w = np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2),
                                   x.T @ (target - p) - 1e-3 * w)
            w += step
            if np.abs(step).max() < 1e-8:
                break
        self.slope, self.offset = float(w[0]), float(w[1])


_table: list[np.ndarray] = []


def _classes() -> np.ndarray:
    if not _table:
        _table.append(letter_classes())
    return _table[0]


def train_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", texts_per_label: int = 2500) -> ToxicityModel:
    """A model from at most ``texts_per_label`` texts of each label.

    ``labels`` has ``doc_id`` and a label of 0 or 1; null labels and texts are
    not used.  Without toxic or without clean texts the model finds nothing.
    """
    marked = docs.filter(F.col(text).isNotNull()).select(doc_id).join(labels.select(doc_id, label), doc_id)
    sample = labelled_sample(marked, docs, doc_id, text, label, texts_per_label).toPandas()
    return ToxicityModel.fit(sample["text"].tolist(), sample["label"].tolist())


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: str | Column = "text") -> Column:
    """Probability that a whole text is toxic; null and empty texts score as a
    text without any suspicious word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out, block, size = [np.zeros(0)], [], 0
            for value in batch:
                block.append(value.as_py() or "")
                size += len(block[-1])
                if size >= SLICE_CHARS:
                    out.append(shared.value.scores(block))
                    block, size = [], 0
            if block:
                out.append(shared.value.scores(block))
            yield pa.array(np.concatenate(out), pa.float64())

    return F.arrow_udf(run, "double")(text)
