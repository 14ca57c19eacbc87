"""A compressed full-text index over a list of words, searched for words one letter apart."""

from __future__ import annotations

import numpy as np

from playmetrics.llm.suffix_arrays import suffix_array
from playmetrics.llm.text_arrays import ranges

GAP = 1  # stands before and after every word; sorts before all letters


class WordIndex:
    """FM-index of distinct words, given in ascending order and made of Latin-1 letters.

    A range of ranks stands for all places in the word list where some string stands. Putting a letter in
    front of that string takes two look-ups, however long the list is.
    """

    def __init__(self, words: list[str]):
        joined = ("\x01" + "\x01".join(words) + "\x01").encode("latin-1")
        self.text = np.frombuffer(joined, np.uint8)
        gaps = np.flatnonzero(self.text == GAP)
        self.starts, self.ends = gaps[:-1] + 1, gaps[1:]
        # Words differ, so two suffixes differ by the end of their second word.
        order, _ = suffix_array(self.text, 2 * int((self.ends - self.starts).max(initial=0)) + 4)
        self.before = self.text[order - 1]
        self._size = len(order)
        self._places = np.sort(self.before.astype(np.int64) * self._size + np.arange(self._size))

    def put_before(self, letters: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Bounds of the ranks of ``letter + string``, from bounds of the ranks of ``string``."""
        return np.searchsorted(self._places, letters.astype(np.int64) * self._size + ranks)

    def _every_letter_before(self, low: np.ndarray, high: np.ndarray):
        """Each range with every letter that stands before it: number of the range, letter, new bounds."""
        # Ranges that many searches share are looked at once.
        ends, which = np.unique(low * (self._size + 1) + high, return_inverse=True)
        low, high = np.divmod(ends, self._size + 1)
        sizes = high - low
        pairs = np.unique(np.repeat(np.arange(len(low)), sizes) << 8 | self.before[ranges(low, sizes)])
        at, letters = pairs >> 8, (pairs & 255).astype(np.uint8)
        at, letters = at[letters != GAP], letters[letters != GAP]
        new_low, new_high = self.put_before(letters, low[at]), self.put_before(letters, high[at])
        first = np.searchsorted(at, np.arange(len(low) + 1))
        counts = np.diff(first)[which]
        child = ranges(first[which], counts)
        return np.repeat(np.arange(len(which)), counts), letters[child], new_low[child], new_high[child]

    def one_letter_apart(self, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of numbers of words: each word of ``asked`` with those one replaced or inserted letter away.

        The last ``exact`` letters of the asked word must be the same in both; the one change is searched
        for in the letters before them.
        """
        begin = self.starts[asked]
        at = self.ends[asked] - 1  # the next letter to match, from the right
        stop = self.ends[asked] - exact
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(self.starts) + 1)
        query = np.arange(len(asked))
        for _ in range(int(exact.max(initial=0))):
            on = np.flatnonzero(at >= stop)
            letters = self.text[at[on]]
            low[on], high[on] = self.put_before(letters, low[on]), self.put_before(letters, high[on])
            at[on] -= 1
        found = []
        changed = tuple(np.zeros(0, np.int64) for _ in range(4))
        while len(query) or len(changed[0]):
            # Words with their one change behind them only go on matching.
            who, where, lo, hi = changed
            letters = np.where(where >= begin[who], self.text[where], GAP)
            lo, hi = self.put_before(letters, lo), self.put_before(letters, hi)
            done = (letters == GAP) & (hi > lo)
            # Ranks of gaps follow the order of the words after them; the last gap, with none, is first.
            found.append(who[done] * np.int64(len(self.starts)) + lo[done] - 1)
            on = (letters != GAP) & (hi > lo)
            changed = who[on], where[on] - 1, lo[on], hi[on]
            if len(query):
                # The others take their change here, or match one more letter.
                state, letter, lo, hi = self._every_letter_before(low, high)
                who, where = query[state], at[state]
                inside = where >= begin[who]
                other = inside & (letter != self.text[where])
                changed = tuple(np.concatenate(parts) for parts in zip(
                    changed, (who[other], where[other] - 1, lo[other], hi[other]), (who, where, lo, hi)))
                same = inside & (letter == self.text[where])
                query, at, low, high = who[same], where[same] - 1, lo[same], hi[same]
        pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        who, near = np.divmod(pairs, max(len(self.starts), 1))
        return asked[who], near
