"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np

WIDTH = 5
# Texts are hashed in slices of about this many bytes, as each byte takes some 60 in memory.
HASHED_BYTES = 200_000
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.default_rng(20240607)
_MULTIPLIERS = _rng.integers(0, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit of a 64-bit hash."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z as a-z, and the number of words of each text."""
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    cuts = np.flatnonzero(np.diff(ends // HASHED_BYTES)) + 1
    parts = [_slice_hashes(texts[a:b]) for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(texts)])]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _slice_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(texts).lower() + b" ", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    ends = np.flatnonzero(space & np.r_[False, ~space[:-1]])
    sizes = ends - starts
    inside = np.flatnonzero(~space)
    place = np.arange(len(inside)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # Beyond the table the multipliers repeat, shifted by the round.
    values = data[inside].astype(np.uint64) * (_MULTIPLIERS[place % 4096] + (place // 4096 * 2).astype(np.uint64))
    hashes = mix(np.add.reduceat(values, np.cumsum(sizes) - sizes) + sizes.astype(np.uint64))
    text_ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    before = np.searchsorted(starts, text_ends)
    return hashes, np.diff(np.r_[0, before])


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingles of each text: hashes of ``WIDTH`` words in a
    row, or of all words if there are fewer; none for a text without words."""
    words, counts = word_hashes(texts)
    n = max(0, len(words) - WIDTH + 1)
    joined = np.zeros(n, np.uint64)
    for k in range(WIDTH):
        joined += words[k:k + n] * _MULTIPLIERS[k]
    joined = mix(joined)
    out, at = [], 0
    for count in counts.tolist():
        if count >= WIDTH:
            found = np.sort(joined[at:at + count - WIDTH + 1])
            out.append(found[np.r_[True, found[1:] != found[:-1]]])
        elif count:
            part = words[at:at + count] * _MULTIPLIERS[:count]
            out.append(mix(part.sum(keepdims=True, dtype=np.uint64) + np.uint64(count)))
        else:
            out.append(np.zeros(0, np.uint64))
        at += count
    return out
