"""Text expressions: the comment tokenizer, titles and n-grams.

Tokens of a text: split it at space, tab, LF, CR and form feed only; in each
piece delete every character that is not an ASCII letter or digit, then
lower-case; drop empty pieces.  ``Don't`` gives ``dont``, ``I.M.O.`` gives
``imo`` and ``café`` gives ``caf``.  Vertical tab and no-break space do not
split, so ``a\\x0bb`` is the single token ``ab``.

The split-then-clean definition is evaluated as one fused expression: first
delete everything that is neither an ASCII letter, a digit nor one of the five
separators, then take the maximal runs of letters and digits.  A piece between
separators turns into exactly one such run (or vanishes when nothing is left),
so the two forms agree, and the whole body is handled by two regex calls in the
JVM instead of one call per token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that separate tokens: space, tab, LF, CR, form feed.
TOKEN_SEPARATORS = " \t\n\r\f"

_DELETE = r"[^0-9A-Za-z \t\n\r\f]"
_RUN = r"[0-9a-z]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(c: Column | str) -> Column:
    """Array of the normalized tokens of a string column; NULL stays NULL.

    Deleting before lower-casing matters: some non-ASCII capitals (the Kelvin
    sign, dotted I) lower-case to ASCII letters and must still vanish.
    """
    cleaned = F.lower(F.regexp_replace(_col(c), _DELETE, ""))
    return F.regexp_extract_all(cleaned, F.lit(_RUN), 0)


def ngrams(tokens: Column | str, n: int) -> Column:
    """Array of the runs of ``n`` consecutive tokens, joined by single spaces.

    Built from ``n`` shifted slices of the token array combined pairwise with
    ``zip_with``, so each position costs O(n) and the token array itself is
    referenced only outside the lambdas (never recomputed per position).  A
    token array shorter than ``n`` gives an empty array.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    t = _col(tokens)
    if n == 1:
        return t
    m = F.size(t) - (n - 1)
    grams = F.slice(t, 1, m)
    for k in range(1, n):
        grams = F.zip_with(grams, F.slice(t, k + 1, m), lambda x, y: F.concat(x, F.lit(" "), y))
    return F.when(F.size(t) >= n, grams).otherwise(F.array().cast("array<string>"))


def body_title(c: Column | str) -> Column:
    """The first line of a text: up to its first LF, one trailing CR removed."""
    first = F.substring_index(_col(c), "\n", 1)
    return F.regexp_replace(first, r"\r\z", "")
