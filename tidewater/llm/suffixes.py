"""Suffix arrays by the difference-cover method, vectorised with numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of an array of integers (1 or more), in order.

    Suffixes that start at positions 1 and 2 modulo 3 are sorted by their first
    three symbols.  Where that leaves ties, the triples' names make a text two
    thirds as long, which is sorted the same way.  The remaining suffixes are
    sorted by their first symbol and the rank of what follows, and merged in.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate([text, np.zeros(3, text.dtype)]).astype(np.int64)
    size = int(s.max()) + 1
    ends_alone = n % 3 == 1  # then an empty suffix keeps the two halves apart
    ones, twos = np.arange(1, n + ends_alone, 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    pair, third = s[sample] * size + s[sample + 1], s[sample + 2]
    order = np.lexsort((third, pair))
    new = (np.diff(pair[order]) != 0) | (np.diff(third[order]) != 0)
    names = np.empty(len(sample), np.int64)
    names[order] = np.concatenate([[1], 1 + np.cumsum(new)])
    if not new.all():
        order = suffix_array(names)
        names[order] = np.arange(1, len(sample) + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = names
    sampled = sample[order]
    sampled = sampled[sampled < n]

    high = n + 3
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(s[rest] * high + rank[rest + 1], kind="stable")]
    is_one = sampled % 3 == 1
    one, two = sampled[is_one], sampled[~is_one]
    before = np.searchsorted(s[one] * high + rank[one + 1], s[rest] * high + rank[rest + 1])
    # Names of two symbols keep the merge keys within 64 bits.
    both = np.concatenate([s[two] * size + s[two + 1], s[rest] * size + s[rest + 1]])
    heads = np.unique(both, return_inverse=True)[1] * high
    before += np.searchsorted(heads[: len(two)] + rank[two + 2], heads[len(two) :] + rank[rest + 2])
    out = np.empty(n, np.int64)
    place = before + np.arange(len(rest))
    taken = np.zeros(n, bool)
    taken[place] = True
    out[place], out[~taken] = rest, sampled
    return out
