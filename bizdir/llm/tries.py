"""Double-array tries over phrases of hashed words, read by many text positions at once.

A word's place among the trie's words is written as two digits, so each word is two
steps. From state s, digit d leads to ``base[s] ^ d`` if ``check`` names s there.
"""

from __future__ import annotations

import numpy as np

DIGIT = 11  # bits of a digit; a trie has at most 2^(2 * DIGIT) words
FULL_ROW = 256  # states with so many followers get a stretch of the arrays of their own
SLOTS_PER_STATE = 3


class Trie:
    def __init__(self, phrases: list[np.ndarray]):
        """``phrases`` holds one array per length, with a row of word hashes for each phrase.
        Phrases are numbered in that order."""
        self.words = np.unique(np.concatenate([np.zeros(0, np.uint64), *(p.ravel() for p in phrases)]))
        self.size = sum(map(len, phrases))
        parents, digits, ends = self._states(phrases)
        self._place(parents, digits)
        self.phrase_at = np.full(len(self.base), -1, np.int32)
        self.phrase_at[self.slots[ends]] = np.arange(self.size)
        del self.slots

    def _states(self, phrases: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each state's parent and digit, level by level from the root on, and where phrases end."""
        longest = max((p.shape[1] for p in phrases), default=0)
        state = np.zeros(self.size, np.int64)
        lengths = np.repeat([p.shape[1] for p in phrases], [len(p) for p in phrases])
        codes = np.zeros((self.size, longest), np.int64)
        at = 0
        for part in phrases:
            codes[at : at + len(part), : part.shape[1]] = np.searchsorted(self.words, part)
            at += len(part)
        parents, digits, known = [np.array([-1])], [np.array([0])], 1
        for level in range(2 * longest):
            going = np.flatnonzero(lengths > level // 2)
            code = codes[going, level // 2]
            digit = code & ((1 << DIGIT) - 1) if level % 2 else code >> DIGIT
            steps, number = np.unique(state[going] << DIGIT | digit, return_inverse=True)
            parents.append(steps >> DIGIT)
            digits.append(steps & ((1 << DIGIT) - 1))
            state[going] = known + number
            known += len(steps)
        return np.concatenate(parents), np.concatenate(digits), state

    def _place(self, parents: np.ndarray, digits: np.ndarray) -> None:
        """Give every state a slot that its parent's base and its digit lead to, and no other state has."""
        followers = np.bincount(parents[1:], minlength=len(parents))
        full = np.flatnonzero(followers >= FULL_ROW)
        stretch = 1 << DIGIT
        stretches = 1 + len(full) + (SLOTS_PER_STATE * len(parents)) // stretch
        taken = np.zeros(stretches * stretch, bool)
        taken[0] = True  # the root
        base_of = np.full(len(parents), -1, np.int64)
        base_of[full] = (1 + np.arange(len(full))) * stretch
        own = np.flatnonzero(followers[parents] >= FULL_ROW)
        own = own[own > 0]
        taken[base_of[parents[own]] ^ digits[own]] = True
        by_parent = np.argsort(parents, kind="stable")[1:]  # states but the root, those of a parent together
        first = np.concatenate([[0], np.cumsum(followers)])
        random, winner = np.random.default_rng(1), np.zeros(len(taken), np.int64)
        for count in np.unique(followers[(followers > 0) & (followers < FULL_ROW)])[::-1]:
            left = np.flatnonzero(followers == count)
            while len(left):  # all try a place at once; of those that clash one stays
                bases = random.integers(0, len(taken), len(left))
                states = by_parent[first[left][:, None] + np.arange(count)]
                wanted = bases[:, None] ^ digits[states]
                free = ~taken[wanted].any(axis=1)
                winner[wanted[free]] = left[free, None]
                free &= (winner[wanted] == left[:, None]).all(axis=1)
                base_of[left[free]] = bases[free]
                taken[wanted[free]] = True
                left = left[~free]
        self.slots = np.zeros(len(parents), np.int64)
        self.slots[1:] = base_of[parents[1:]] ^ digits[1:]
        self.base = np.full(len(taken), -1, np.int32)
        self.base[self.slots] = base_of
        self.check = np.full(len(taken), -1, np.int32)
        self.check[self.slots[1:]] = self.slots[parents[1:]]

    def count(self, hashes: np.ndarray, pieces: np.ndarray, longest: int) -> np.ndarray:
        """How often each phrase stands among words with these hashes, within one piece."""
        totals = np.zeros(self.size, np.int64)
        if not self.size:
            return totals
        codes = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        codes[self.words[codes] != hashes] = -1
        starts = np.arange(len(hashes))
        states = np.zeros(len(hashes), np.int64)
        for step in range(longest):
            inside = starts + step < len(hashes)
            starts, states = starts[inside], states[inside]
            at = codes[starts + step]
            going = (at >= 0) & (pieces[starts + step] == pieces[starts])
            starts, states, at = starts[going], states[going], at[going]
            for shift in (DIGIT, 0):
                after = self.base[states] ^ (at >> shift & ((1 << DIGIT) - 1))
                going = self.check[np.maximum(after, 0)] == states
                starts, states, at = starts[going], after[going], at[going]
            found = self.phrase_at[states]
            totals += np.bincount(found[found >= 0], minlength=self.size)
        return totals
