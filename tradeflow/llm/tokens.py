"""Token ids of many texts at once, with a byte-level BPE vocabulary.

Such a tokenizer first splits a text into words by a fixed pattern and encodes
each by itself. Corpora repeat words, so a batch is split with numpy, its words
are told apart by hash, and only words not met before are encoded. Ids equal
those that the ``tokenizers`` library gives for the same vocabulary file; texts
with added tokens or characters of unknown class are left to that library.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from . import scan

# How the byte-level pre-tokenizer splits text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space.
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_CODES = 0x30000
_BLANK, _SPACE, _LETTER, _NUMBER, _OTHER, _UNKNOWN = range(6)

# Words remembered before the memory starts anew.
_MOST_WORDS = 400_000

# Words whose ids are held as lists at the same time.
_AT_ONCE = 4096


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    first = {"L": _LETTER, "N": _NUMBER}
    kinds = np.full(_CODES + 1, _OTHER, np.uint8)
    for code in range(_CODES):
        category = unicodedata.category(chr(code))
        kinds[code] = _UNKNOWN if category == "Cn" else first.get(category[0], _OTHER)
    kinds[_SPACES] = _SPACE
    kinds[32] = _BLANK
    kinds[_CODES] = _UNKNOWN
    return kinds


def split_words(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the words of PATTERN start in joined texts that begin and end at
    ``bounds`` (no text is empty)."""
    kind = _classes()[np.minimum(codes, _CODES)]
    n = len(codes)
    opens = np.zeros(n + 1, bool)
    opens[bounds] = True
    white = kind <= _SPACE
    before = np.concatenate([[_SPACE], kind[:-1]])
    white_before = before <= _SPACE
    # A word starts where the class changes, except after a blank, which the
    # word takes along; of several white characters the last stands alone.
    starts = opens[:-1] | np.where(white, ~white_before, (before != kind) & (before != _BLANK))
    closes = np.concatenate([~white[1:], [False]]) & ~opens[1:]
    starts |= white & closes
    quotes = np.flatnonzero((codes == 39) & starts)
    ends = bounds[np.searchsorted(bounds, quotes, side="right")]
    padded = np.concatenate([codes, [0, 0]])
    one, two = padded[quotes + 1], padded[quotes + 2]
    length = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
    for pair in ("re", "ve", "ll"):
        length[(one == ord(pair[0])) & (two == ord(pair[1])) & (quotes + 3 <= ends)] = 2
    short = (length > 0) & (quotes + 1 + length <= ends)
    quotes, length = quotes[short], length[short]
    starts[quotes + 1] = False
    after = quotes + 1 + length
    starts[after[after < n]] = True
    return np.flatnonzero(starts)


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable
    Latin-1 characters stand for themselves, the others count up from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts with the vocabulary in the JSON text ``definition``."""

    def __init__(self, definition: str):
        self._definition = definition
        parts = json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        if parts["model"]["type"] != "BPE" or splitter.get("type") != "ByteLevel" or parts.get("normalizer"):
            raise ValueError("a byte-level BPE vocabulary without normalizer is needed")
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in parts["model"]["vocab"].items()}
        self.size = max(i for i in ranks.values()) + 1
        self.token_bytes = {i: token for token, i in ranks.items()}
        self._words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._added = [t["content"] for t in parts.get("added_tokens", [])]
        self._forget()

    @cached_property
    def _whole(self) -> Tokenizer:
        """The library's tokenizer, loaded only where a text needs it."""
        return Tokenizer.from_str(self._definition)

    def _forget(self) -> None:
        # Hashes of the known words in order, and each word's number.
        self._hashes = np.zeros(0, np.uint64)
        self._numbers = np.zeros(0, np.int32)
        self._ids = np.zeros(1 << 20, np.uint32)
        self._ends = np.zeros(1 << 18, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        at, used = len(self._hashes), int(self._ends[len(self._hashes)])
        for first in range(0, len(words), _AT_ONCE):
            encoded = [self._words.encode_ordinary(w) for w in words[first : first + _AT_ONCE]]
            ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
            while used + len(ids) > len(self._ids):
                self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
            while at + len(encoded) + 1 > len(self._ends):
                self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
            self._ids[used : used + len(ids)] = ids
            self._ends[at + 1 : at + len(encoded) + 1] = used + np.cumsum([len(e) for e in encoded])
            at, used = at + len(encoded), used + len(ids)
        places = np.searchsorted(self._hashes, hashes)
        self._numbers = np.insert(self._numbers, places, np.arange(at - len(words), at, dtype=np.int32))
        self._hashes = np.insert(self._hashes, places, hashes)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, ends)``: the ids of all texts and where each text's ids end."""
        joined = "".join(texts)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        odd = {i for i, t in enumerate(texts) if any(a in t for a in self._added)}
        unknown = np.flatnonzero(_classes()[np.minimum(codes, _CODES)] == _UNKNOWN)
        odd |= set(np.searchsorted(np.cumsum(lengths), unknown, side="right").tolist())
        if odd:
            return self._encode_apart(texts, odd)
        if not len(codes):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        text_ends = np.cumsum(lengths)
        starts = split_words(codes, np.unique(np.concatenate([[0], text_ends])))
        ends = np.append(starts[1:], len(codes))
        hashes = scan.PrefixHash(codes.astype(np.uint64) * np.uint64(0xA0761D6478BD642F) + np.uint64(1)).between(starts, ends)
        found, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._hashes) > _MOST_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(found, self._hashes, assume_unique=True))
        spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
        self._learn(found[new], [joined[a:b] for a, b in spans])
        known = self._numbers[np.searchsorted(self._hashes, found)][inverse]
        begin, count = self._ends[known], self._ends[known + 1] - self._ends[known]
        word_ends = np.cumsum(count)
        ids = self._ids[np.repeat(begin - (word_ends - count), count) + np.arange(word_ends[-1])]
        return ids, np.concatenate([[0], word_ends])[np.searchsorted(starts, text_ends)]

    def _encode_apart(self, texts: list[str], odd: set[int]) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = self.encode([t for i, t in enumerate(texts) if i not in odd])
        usual = iter(np.split(ids, ends))
        parts = [
            np.array(self._whole.encode(t, add_special_tokens=False).ids, np.uint32) if i in odd else next(usual)
            for i, t in enumerate(texts)
        ]
        return np.concatenate(parts), np.cumsum([len(p) for p in parts])


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this process; it keeps the words it has met."""
    return WordEncoder(definition)
