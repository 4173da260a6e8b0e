"""A minimal acyclic transducer from words to token ids, stored as flat arrays.

The automaton shares prefixes and suffixes.  Each edge carries the number of words that
come before it in sorted order; their sum along a path is the rank of the word, which
addresses its ids.  The arrays live in one ``.npy`` file, which every Python process of a
machine maps into memory instead of loading a copy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

FINAL = 256  # label of the edge that ends a word; bytes are 0 to 255


def minimal_automaton(entries: Sequence[bytes]) -> list[dict[int, int]]:
    """States as {label: target} of the smallest automaton for sorted, distinct ``entries``; state 0 ends words.

    Words are added in order.  Once a branch can get no further words, its states are
    replaced by equal ones seen before, from the leaves upwards.
    """
    states: list[dict[int, int]] = [{}]
    register: dict[tuple, int] = {}
    path: list[dict[int, int]] = [{}]  # open states along the last word
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            edges = path.pop()
            key = tuple(edges.items())
            if key not in register:
                register[key] = len(states)
                states.append(edges)
            path[-1][last[len(path) - 1]] = register[key]

    for entry in entries:
        shared = 0
        while shared < min(len(entry), len(last)) and entry[shared] == last[shared]:
            shared += 1
        close(shared)
        path += [{} for _ in entry[shared:]]
        path[-1][FINAL] = 0
        last = entry
    close(0)
    states.append(path[0])  # the start is the last state
    return states


def compile_lexicon(lexicon: dict[bytes, Sequence[int]], path: str) -> None:
    """Write the transducer of ``lexicon`` (word to ids) to ``path``.

    Layout, all in one array of unsigned 64-bit integers: the counts of edges, words and
    ids; the edges' keys (state and label), targets and skipped words; the words' offsets;
    the ids.
    """
    entries = sorted(lexicon)
    states = minimal_automaton(entries)
    below = [1] + [0] * (len(states) - 1)  # words that can follow each state
    keys, targets, skips = [], [], []
    for state, edges in enumerate(states[1:], 1):  # targets always come first
        # A word ends before it goes on, as in sorted order.
        for label in sorted(edges, key=lambda x: -1 if x == FINAL else x):
            keys.append(state * 512 + label)
            targets.append(edges[label])
            skips.append(below[state])
            below[state] += below[edges[label]]
    order = np.argsort(np.array(keys, np.uint64), kind="stable")
    ids = [lexicon[entry] for entry in entries]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)])
    flat = [i for x in ids for i in x]
    np.save(path, np.concatenate([
        np.array([len(keys), len(entries), len(flat), len(states) - 1], np.uint64),
        *[np.array(x, np.uint64)[order] for x in (keys, targets, skips)],
        offsets.astype(np.uint64), np.array(flat, np.uint64)]))


class Transducer:
    """Looks up many words at once in a mapped file of ``compile_lexicon``."""

    def __init__(self, path: str):
        data = np.load(path, mmap_mode="r").view(np.ndarray)
        edges, entries, n_ids, self.start = (int(x) for x in data[:4])
        bounds = np.cumsum([4, edges, edges, edges, entries + 1, n_ids])
        self.keys, self.targets, self.skips, self.offsets, self.ids = (
            data[a:b] for a, b in zip(bounds[:-1], bounds[1:]))

    def ranks(self, entries: Sequence[bytes]) -> np.ndarray:
        """Rank of each word, or -1 for words that the lexicon lacks."""
        rank = np.full(len(entries), -1, np.int64)
        if not len(self.keys) or not entries:
            return rank
        lengths = np.array([len(x) for x in entries], np.int64)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        letters = np.frombuffer(b"".join(entries), np.uint8)
        alive, state = np.arange(len(entries)), np.full(len(entries), self.start, np.uint64)
        total = np.zeros(len(entries), np.int64)
        step = 0
        while len(alive):
            ends = lengths[alive] == step
            label = np.full(len(alive), FINAL, np.uint64)
            label[~ends] = letters[starts[alive[~ends]] + step]
            key = state * np.uint64(512) + label
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[edge] == key
            total[alive] += self.skips[edge].astype(np.int64)
            rank[alive[found & ends]] = total[alive[found & ends]]
            on = found & ~ends
            alive, state = alive[on], self.targets[edge[on]]
            step += 1
        return rank

    def lookup(self, entries: Sequence[bytes]) -> list[list[int] | None]:
        """Ids of each word, or None."""
        return [None if r < 0 else self.ids[int(self.offsets[r]):int(self.offsets[r + 1])].tolist()
                for r in self.ranks(entries)]
