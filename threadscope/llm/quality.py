"""Quality rules whose limits follow each language and source.

Every text is measured once.  Mergeable quantile sketches of the measures are
built per language and source, merged per language and over all, and turned
into limits; a join with the limits then decides every document.  A group's
limit leans on that of its language, and this on the overall one, by the number
of documents behind each, so small groups need no rule of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadscope.llm.tables import written
from threadscope.llm.words import SPACES, text_slices

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Measure: (numerator, denominator, least spread).  The limit is the upper
# quartile plus ``reach`` times the quartile distance, taken as at least the
# least spread, so that measures that are nearly always zero keep some room.
MEASURES = {
    "symbol_share": ("n_symbols", "word_chars", 0.02),
    "word_length": ("word_chars", "n_words", 0.6),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.15),
    "repeat_share": ("n_repeat_words", "n_words", 0.1),
}


def count_text(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one UTF-8 text."""
    words = text.split()
    solid = text.translate(None, SPACES)
    chars = len(solid.decode("utf-8", "replace"))
    symbols = len(solid) - len(solid.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        end = 0  # words before this position are counted already
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated


def text_counts(text: str | Column) -> Column:
    """A struct of ``COUNTS`` for a text column; a null text has only zeros.

    Lines are cut at line feeds and count if they hold a word; a duplicate line
    equals an earlier one.  Repeated words lie in a three-word window that
    occurs more than once in the text.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [count_text(t) for block in text_slices(batch) for t in block]
            yield pa.StructArray.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(COUNTS))], COUNTS)

    text = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(run, ", ".join(f"{c} bigint" for c in COUNTS))(text.cast("binary"))


def measure_limits(measured: DataFrame, groups: tuple[str, str] = ("lang", "source"),
                   reach: float = 3.0, prior_docs: int = 200) -> DataFrame:
    """One row per language and source with the upper limit of each measure."""
    fine = measured.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])

    def merged(*keys: str) -> DataFrame:
        return fine.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    def limits(df: DataFrame, prefix: str) -> DataFrame:
        def limit(m: str) -> Column:
            q = [F.kll_sketch_get_quantile_double(m, F.lit(x)) for x in (0.25, 0.75)]
            # A group without any word has empty sketches, which have no quantiles.
            return F.when(F.kll_sketch_get_n_double(m) > 0,
                          q[1] + reach * F.greatest(q[1] - q[0], F.lit(MEASURES[m][2])))
        keys = [c for c in df.columns if c in groups]
        return df.select(*keys, F.col("n").alias(f"{prefix}_n"),
                         *[F.coalesce(limit(m), F.lit(0.0)).alias(f"{prefix}_{m}") for m in MEASURES])

    lang = groups[0]
    by_lang = limits(merged(lang), "l").withColumnRenamed(lang, "l_key")
    total = limits(merged(), "t")  # one row
    both = (limits(fine, "g").join(by_lang, F.col(lang).eqNullSafe(F.col("l_key")))
            .join(F.broadcast(total)))

    def lean(m: str) -> Column:
        above = ((F.col("l_n") * F.col(f"l_{m}") + prior_docs * F.col(f"t_{m}"))
                 / (F.col("l_n") + prior_docs))
        return ((F.col("g_n") * F.col(f"g_{m}") + prior_docs * above)
                / (F.col("g_n") + prior_docs)).alias(f"max_{m}")

    return both.select(*groups, *[lean(m) for m in MEASURES])


def judge_quality(docs: DataFrame, text: str = "text", groups: tuple[str, str] = ("lang", "source"),
                  reach: float = 3.0, keep_text: bool = False) -> DataFrame:
    """``docs``, without its text unless ``keep_text``, with ``COUNTS``, the measures, ``base_failed``
    and ``kept``.

    A text fails the base rule with fewer than 50 words or when over half of its
    words are repeated.  Others are kept if no measure passes its group's limit.
    Null languages and sources are groups like any other; an empty table gives
    an empty result.  Columns of ``docs`` with the names of results are replaced.
    """
    own = {*COUNTS, *MEASURES, *(f"max_{m}" for m in MEASURES), "base_failed", "kept", "counts"}
    carried = [c for c in docs.columns if (keep_text or c != text) and c not in own]
    counted = docs.select(*carried, text_counts(docs[text]).alias("counts")).select(*carried, "counts.*")
    measured = written(counted.select("*", *[
        F.when(F.col(b) > 0, F.col(a) / F.col(b)).alias(m) for m, (a, b, _) in MEASURES.items()]),
        "quality_measures")
    # As a stored table its size is known, so a small one is broadcast and texts stay in place.
    limits = written(measure_limits(measured, groups, reach), "quality_limits")
    renamed = limits.select(*[F.col(g).alias(f"_{g}") for g in groups], *[f"max_{m}" for m in MEASURES])
    joined = measured.join(renamed, [measured[g].eqNullSafe(renamed[f"_{g}"]) for g in groups], "left")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.lit(True)
    for m in MEASURES:
        within = within & F.coalesce(F.col(m) <= F.col(f"max_{m}"), F.lit(True))
    return joined.drop(*[f"_{g}" for g in groups]).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within})
