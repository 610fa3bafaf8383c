"""Simple-8b: whole numbers packed into 64-bit words, read and written on whole arrays.

The top four bits of a word select how many values its other 60 bits hold. Blocks of
``BLOCK`` values start on a word of their own, so they are packed side by side, one word of
every block per step, and any block is read without the ones before it.
"""

from __future__ import annotations

import numpy as np

#: Values per word and bits per value, by selector. Selector 15 is an escape: the next word is
#: one value of more than 60 bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60, 64])
ESCAPE = 15
BLOCK = 1024
_BITS = np.uint64(60)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words for unsigned 64-bit values, and the first word of each block of BLOCK values."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, "<u8"), np.zeros(0, np.int64)
    left = np.resize(np.arange(BLOCK, 0, -1, dtype=np.int16), n)
    left[n - 1 - (n - 1) % BLOCK :] = np.arange((n - 1) % BLOCK + 1, 0, -1)
    # Per value, the first selector that is wide enough; per run of 1, 2, 4, ... values, the greatest of theirs.
    need = np.zeros(n + COUNTS[0], np.uint8)
    most = int(values.max())
    short = values.astype(np.min_scalar_type(most))  # narrow numbers compare faster
    for width in WIDTHS[:13]:
        if most >> int(width):
            need[:n] += short >= short.dtype.type(1 << int(width))
    if most >> 60:
        need[:n][values >> _BITS != 0] = ESCAPE
    runs = {1: need}
    while 2 * max(runs) <= COUNTS[0]:
        size, run = max(runs), runs[max(runs)]
        runs[2 * size] = np.maximum(run[:-size], run[size:])
    best = np.full(n, ESCAPE, np.uint8)
    for code in range(13, -1, -1):  # the fullest word that fits wins
        size = 1 << int(COUNTS[code]).bit_length() - 1
        rest = COUNTS[code] - size
        np.putmask(best, (np.maximum(runs[size][:n], runs[size][rest : rest + n]) <= code) & (left >= COUNTS[code]), code)
    starts = np.arange(0, n, BLOCK)
    ends, now, chosen = np.minimum(starts + BLOCK, n), starts, []
    while len(now):
        chosen.append(now)
        now = now + COUNTS[best[now]]
        open_ = now < ends
        now, ends = now[open_], ends[open_]
    heads = np.sort(np.concatenate(chosen))
    codes = best[heads]
    places = np.cumsum(1 + (codes == ESCAPE)) - 1 - (codes == ESCAPE)
    words = np.zeros(places[-1] + 1 + (codes[-1] == ESCAPE), np.uint64)
    words[places] = codes.astype(np.uint64) << _BITS
    for code in np.unique(codes):
        own = codes == code
        if code == ESCAPE:
            words[places[own] + 1] = values[heads[own]]
        else:
            for i in range(COUNTS[code]):
                words[places[own]] |= values[heads[own] + i] << np.uint64(i * WIDTHS[code])
    return words.astype("<u8"), places[np.searchsorted(heads, starts)]


def unpack(words: np.ndarray) -> np.ndarray:
    """The values of whole blocks of words."""
    words = np.asarray(words, np.uint64)
    codes = (words >> _BITS).astype(np.int64)
    heads = np.ones(len(words), bool)
    if (codes == ESCAPE).any():  # the word behind an escape is a value, whatever its top bits are
        for i in np.flatnonzero(codes == ESCAPE):
            if heads[i] and i + 1 < len(words):
                heads[i + 1] = False
    heads = np.flatnonzero(heads)
    codes = codes[heads]
    ends = np.cumsum(COUNTS[codes])
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for code in np.unique(codes):
        own = codes == code
        first = ends[own] - COUNTS[code]
        if code == ESCAPE:
            out[first] = words[heads[own] + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[code])) - 1)
        for i in range(COUNTS[code]):
            out[first + i] = words[heads[own]] >> np.uint64(i * WIDTHS[code]) & mask
    return out
