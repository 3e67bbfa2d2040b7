"""Two-stage suffix sorting of a byte buffer, and the repeated strings it shows."""

from __future__ import annotations

import numpy as np

from .rolling import powers, rolling_hashes


_LEAP = 64  # bytes passed over at once where all tied suffixes share them


def _sorted_directly(at: np.ndarray, text: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` in the order of the first ``depth`` bytes of their suffixes.

    Groups of tied suffixes are refined by the next eight bytes, or pass over more that hash alike in the whole group.
    Suffixes that agree up to ``depth`` stay in the order of their positions.
    """
    padded = np.concatenate([text, np.zeros(depth + _LEAP, np.uint8)])
    table = powers(len(padded))
    leaps, rest = rolling_hashes(padded, _LEAP, table), rolling_hashes(padded, depth, table)
    words = np.zeros(len(padded) - 7, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i:len(padded) - 7 + i]
    order = at[np.argsort(words[at], kind="stable")]
    open_, new = np.arange(len(order)), np.append(True, words[order][1:] != words[order][:-1])[:len(order)]
    done = np.full(len(order), 8)

    def agree(values: np.ndarray) -> np.ndarray:
        """Whether all of a group have one value, for each of its members."""
        differ = np.append(False, values[1:] != values[:-1]) & ~new
        return ~(np.add.reduceat(differ, np.flatnonzero(new)) > 0)[np.cumsum(new) - 1]

    while len(open_):
        alone = new & np.append(new[1:], True)
        here = order[open_]
        going = ~alone & (done < depth) & ~agree(rest[here])
        open_, new, done, here = open_[going], new[going], done[going], here[going]
        if not len(open_):
            break
        leap = agree(leaps[here + done])
        part = np.flatnonzero(~leap)
        done[leap] += _LEAP
        key, group = words[here[part] + done[part]], np.cumsum(new)[part]
        by = np.lexsort((key, group))
        order[open_[part]] = here[part][by]
        key = key[by]
        new[part[1:]] |= key[1:] != key[:-1]
        done[part] += 8
    return order


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``text`` (uint8) in the order of the first ``depth`` bytes of their suffixes.

    Only suffixes smaller than their successors are sorted directly.  The others are induced in one scan over the
    buckets of first bytes: a suffix follows from the place of its successor, which lies in a smaller bucket, or in a
    run of its own byte, where shorter runs come first.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)  # last position of each run of one byte
    starts = np.append(0, ends[:-1] + 1)
    rising = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    run = np.repeat(np.arange(len(ends)), ends - starts + 1)
    direct = _sorted_directly(np.flatnonzero(rising[run]), text, depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    arrived: list[list[np.ndarray]] = [[] for _ in range(256)]
    arrived[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        last = np.concatenate(arrived[byte]) if arrived[byte] else np.zeros(0, np.int64)
        arrived[byte] = []
        length = last - starts[run[last]] + 1
        back = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        induced = (np.repeat(last, length) - back)[np.argsort(back, kind="stable")]
        bucket = np.concatenate([induced, direct[bounds[byte]:bounds[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        by = np.argsort(first, kind="stable")
        cuts = np.flatnonzero(np.diff(first[by])) + 1
        for part in np.split(before[by], cuts) if len(by) else ():
            arrived[text[part[0]]].append(part)
    return np.concatenate(out)


def repeated_starts(text: np.ndarray, usable: np.ndarray, length: int) -> np.ndarray:
    """Mask of the ``usable`` positions whose next ``length`` bytes also follow another usable position.

    Neighbours in suffix order have the longest common prefixes.  Those whose next bytes hash alike are compared byte by
    byte, a whole run at once where neighbours of adjacent positions are adjacent too.
    """
    hashes = np.append(rolling_hashes(text, length, powers(len(text))), np.zeros(min(len(text), length - 1), np.uint64))
    order = suffix_order(text, length)
    order = order[usable[order]]
    after = np.full(len(text) + 1, -1)
    alike = hashes[order[:-1]] == hashes[order[1:]]
    after[order[:-1][alike]] = order[1:][alike]
    found = np.zeros(len(text), bool)
    at = np.flatnonzero(after >= 0)
    cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(after[at]) != 1)) + 1
    raw = text.tobytes()
    for a, b in zip(np.append(0, cuts).tolist(), np.append(cuts, len(at)).tolist()) if len(at) else ():
        i, j, n = int(at[a]), int(after[at[a]]), b - a
        if raw[i:i + n + length - 1] == raw[j:j + n + length - 1]:
            found[i:i + n] = found[j:j + n] = True
        else:  # two different strings with one hash
            for k in range(n):
                if raw[i + k:i + k + length] == raw[j + k:j + k + length]:
                    found[i + k] = found[j + k] = True
    return found
