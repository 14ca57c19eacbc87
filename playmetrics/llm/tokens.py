"""Token ids of whole texts, encoding each distinct word once.

Some tokenizers drop white space and encode every word on its own. For those the
ids of a text are the joined ids of its words, and natural text repeats its words:
looking words up is then many times faster than encoding the text. Other
tokenizers encode whole texts.
"""

from __future__ import annotations

import struct

import numpy as np

from playmetrics.llm.text_arrays import Texts, distinct, find_words, ranges, worker_state

# Words kept in a worker's memory before it starts anew: about 60 MB.
MAX_WORDS = 150_000
# Marks that often end a word; the tokenizer separates them from letters.
END_MARKS = ".,;:!?*$%&#|)"


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


def _simple(letters: str) -> bool:
    """Whether the text is letters whose lower case needs no context and no composition."""
    return letters.isalpha() and (letters.isascii() or max(letters) < "ɐ" and "İ" not in letters)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        probe = ["Some", "wörds", "it's", "42", "(a)", "..", "x"]
        apart = b"".join(self._encode(probe))
        self._by_word = all(self._encode([gap.join(probe)])[0] == apart for gap in (" ", "\n\n", "\t "))
        self._by_letters = self._by_word and self._letters("wörds") == self._encode(["WÖRDS"])[0]
        self._ids: dict[int, bytes] = {}
        self._parts: dict[str, bytes] = {}

    @classmethod
    def of_worker(cls, tokenizer_json: str) -> TextEncoder:
        """The encoder of this Python worker, with the words it met in earlier tasks."""
        kept = worker_state()
        if kept.get("tokenizer_json") != tokenizer_json:
            kept["tokenizer_json"], kept["encoder"] = tokenizer_json, cls(tokenizer_json)
        return kept["encoder"]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each text has."""
        if not self._by_word:
            data, at = texts.data.tobytes(), texts.offsets
            ids = self._encode([data[a:b].decode() for a, b in zip(at[:-1], at[1:])])
            return np.frombuffer(b"".join(ids), "<u4"), np.array([len(x) // 4 for x in ids], np.int64)
        words = find_words(texts)
        if not len(words.hashes):
            return np.zeros(0, "<u4"), np.zeros(len(texts), np.int64)
        one, number = distinct(words.hashes)
        keys = words.hashes[one].tolist()
        known = self._ids
        if len(known) > MAX_WORDS:
            known.clear()
            self._parts.clear()
        ids = list(map(known.get, keys))
        new = [k for k, x in enumerate(ids) if x is None]
        if new:
            data = texts.data.tobytes()
            at = one[new]
            spans = zip(words.starts[at].tolist(), words.ends[at].tolist())
            self._learn([keys[k] for k in new], [data[a:b].decode() for a, b in spans])
            for k in new:
                ids[k] = known[keys[k]]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(lengths) - lengths
        counts = lengths[number]
        joined = np.frombuffer(b"".join(ids), "<u4")[ranges(starts[number], counts)]
        total = np.concatenate(([0], np.cumsum(counts)))
        return joined, np.diff(total[words.first])

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _letters(self, word: str) -> bytes:
        """Ids of a lower-case word of letters only, straight from the vocabulary's merges."""
        ids = [x.id for x in self._tokenizer.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_LETTERS))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, keys: list[int], words: list[str]) -> None:
        known, parts, others = self._ids, self._parts, []
        for key, word in zip(keys, words):
            letters = word.rstrip(END_MARKS)
            if not (self._by_letters and letters and _simple(letters)):
                others.append((key, word))
                continue
            low, marks = letters.lower(), word[len(letters):]
            ids = parts.get(low)
            if ids is None:
                ids = parts[low] = self._letters(low)
            if marks:
                if marks not in parts:
                    parts[marks] = self._encode([marks])[0]
                ids += parts[marks]
            known[key] = ids
        if others:
            known.update(zip([key for key, _ in others], self._encode([word for _, word in others])))
