"""Token ids of whole texts at the speed of array operations.

White space ends every token of the vocabularies used here, and so does a
punctuation mark after a letter or digit.  A text's ids are therefore those of its
pieces between such places, in a row.  Each worker remembers the ids of pieces it
has seen; only new pieces go to the tokenizer.
"""

from __future__ import annotations

import json

import numpy as np
from tokenizers import Tokenizer

from dockyard.llm.words import Texts, words_of

KNOWN_PIECES = 1_000_000  # a worker forgets all pieces when it would know more

_MARKS = np.isin(np.arange(256), list(b",.;:!?"))
_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_LATIN_LETTER_END = (np.arange(256) >= 0x80) & (np.arange(256) < 0xC0) & ~np.isin(np.arange(256), [0x97, 0xB7])  # after 0xC3


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    return array if size <= len(array) else np.concatenate([array, np.zeros(max(size - len(array), len(array)), array.dtype)])


class TokenIds:
    """Ids under a lower-casing ``tokenizers`` vocabulary, given as the JSON text
    of its file; no special tokens are added, those inside a text count as tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if "Lowercase" not in json.dumps(spec["normalizer"]) or r"[\\p{L}]+" not in json.dumps(spec["pre_tokenizer"]):
            raise ValueError("expected a vocabulary that lower-cases texts and keeps runs of letters together")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.bounds, self.pool = np.zeros(1 << 16, np.int64), np.zeros(1 << 18, np.uint32)

    def _learn(self, codes: list[int], pieces: list[str]) -> None:
        # plain letters need no normalisation or splitting, which take most of the tokenizer's time
        merge = self.tokenizer.model.tokenize
        found = [[t.id for t in merge(p.lower())] if p.isascii() and p.isalpha() else None for p in pieces]
        others = iter(self.tokenizer.encode_batch_fast([p for p, ids in zip(pieces, found) if ids is None], add_special_tokens=False))
        found = [next(others).ids if ids is None else ids for ids in found]
        known, sizes = len(self.place), np.fromiter(map(len, found), np.int64, len(found))
        ends = self.bounds[known] + np.cumsum(sizes)
        self.bounds, self.pool = _grown(self.bounds, known + len(found) + 1), _grown(self.pool, int(ends[-1]))
        self.pool[self.bounds[known]:ends[-1]] = [i for ids in found for i in ids]
        self.bounds[known + 1:known + 1 + len(found)] = ends
        self.place.update(zip(codes, range(known, known + len(found))))

    def of(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, the n + 1 boundaries between texts)."""
        data = texts.data
        mark = np.zeros(len(data), bool)
        mark[1:] = _MARKS[data[1:]] & _ALNUM[data[:-1]]
        mark[2:] |= _MARKS[data[2:]] & _LATIN_LETTER_END[data[1:-1]] & (data[:-2] == 0xC3)
        # letter case matters only in special tokens, which start with these two characters
        special = bool(((data[:-1] == ord("<")) & (data[1:] == ord("|"))).any())
        words = words_of(texts, fold=not special, starts=mark)
        codes, first, which = np.unique(words.code, return_index=True, return_inverse=True)
        listed = codes.tolist()
        if len(self.place) + len(listed) > KNOWN_PIECES:
            self._forget()
        if new := [k for k, code in enumerate(listed) if code not in self.place]:
            starts, ends = words.start[first[new]].tolist(), words.end[first[new]].tolist()
            whole = data.tobytes()
            self._learn([listed[k] for k in new], [whole[a:b].decode() for a, b in zip(starts, ends)])
        place = np.fromiter(map(self.place.__getitem__, listed), np.int64, len(listed))
        begin = self.bounds[place]
        size = (self.bounds[place + 1] - begin)[which]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[np.repeat(begin[which] - ends[:-1], size) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(words.row, np.arange(len(texts.offsets)))]
