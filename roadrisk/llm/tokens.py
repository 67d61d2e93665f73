"""Fast exact token ids: whole texts are encoded piece by piece through a cache.

Both kinds of vocabulary split a text at white space before they merge
anything, so the ids of a text are the ids of its pieces in order. Encoding
each distinct piece once makes long texts several times cheaper than encoding
them whole.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
from array import array
from collections.abc import Sequence

#: Pieces kept by a worker process; at some 200 bytes each, about 100 MB.
CACHE_SIZE = 500_000

# Between two other characters, a single space or line break is a safe cut
# even for byte-level vocabularies, where a piece carries its space.
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
# After a letter or digit, these marks always start a piece of their own.
_MARKS = ".,;:!?*#$%&|"

# Byte-level vocabularies write each byte as one character: printable ones as
# they are in Latin-1, the others as the characters from 256 on, in order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a tokenizer file.

    The ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``
    for tokenizers that split texts at white space first.
    """

    def __init__(self, path: str, cache_size: int = CACHE_SIZE):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.cache: dict[str, bytes] = {}
        self.cache_size = cache_size
        #: Whether the ids of a word depend on the space before it.
        self.keeps_space = self._ids(["a b"])[0] != b"".join(self._ids(["a", "b"]))
        self.folds_case = self._ids(["A"]) == self._ids(["a"])
        #: Whether words of letters can go straight to the vocabulary's merges.
        self.direct = [self._merge("\0" * self.keeps_space + w) for w in ("Word", "\u00e9t\u00e9")] == self._ids(["Word", "\u00e9t\u00e9"])

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _keys(self, text: str) -> list[str]:
        """Cache keys of a text's pieces. A key that starts with NUL stands for the rest
        of it, one that starts with a line break for itself, any other for a space and itself."""
        if not self.keeps_space:
            return text.replace("\n", " ").split(" ")
        spaced = text.replace("\n", " \n")
        if ("  " in spaced or "\n " in spaced or text[0] in " \n" or text[-1] in " \n"
                or not text.replace("\n", "").isprintable()):  # other white space, or none that is safe to cut at
            return ["\0" + p for p in _CUT.split(text)]
        keys = spaced.split(" ")
        keys[0] = "\0" + keys[0]
        return keys

    def _piece(self, key: str) -> str:
        if not self.keeps_space or key[0] == "\n":
            return key
        return key[1:] if key[0] == "\0" else " " + key

    def _parts(self, key: str) -> list[str]:
        """Keys of the smaller pieces that a new piece consists of."""
        mark, parts = "", []
        if self.keeps_space:
            mark = "\0"
            if key[0] == "\n" and len(key) > 1:
                parts, key = ["\0\n"], "\0" + key[1:]
        core = key.rstrip(_MARKS)
        if core[-1:].isalnum() and len(core) < len(key):
            return [*parts, core, mark + key[len(core):]]
        return [*parts, key]

    def _merge(self, key: str) -> bytes | None:
        """Ids of a word of letters alone, without the steps that would leave it as it is."""
        word = key.removeprefix("\0") if self.keeps_space else key
        if not word.isalpha() or "\u0130" in word or "\u03a3" in word or not unicodedata.is_normalized("NFC", word):
            return None
        text = self._piece(key)
        text = (text.lower() if self.folds_case else text).encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(text)]).tobytes()

    def _learn(self, keys: list[str]) -> None:
        parts = [self._parts(k) for k in keys]
        new = {p for own in parts for p in own}.difference(self.cache)
        found = {p: self._merge(p) for p in new} if self.direct else dict.fromkeys(new)
        others = [p for p, ids in found.items() if ids is None]
        found.update(zip(others, self._ids([self._piece(p) for p in others])))
        self.cache.update(found)
        self.cache.update((k, b"".join([self.cache[p] for p in own])) for k, own in zip(keys, parts) if len(own) > 1)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text as bytes, four per id; null counts as empty."""
        found = []
        for text in texts:
            keys = self._keys(text) if text else []
            ids = list(map(self.cache.get, keys))
            if None in ids:
                missing = list({k for k, known in zip(keys, ids) if known is None})
                if len(self.cache) + len(missing) > self.cache_size:
                    self.cache.clear()
                    missing = list(set(keys))
                self._learn(missing)
                ids = map(self.cache.__getitem__, keys)
            found.append(b"".join(ids))
        return found


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of this worker process for ``path``; its cache outlives a task."""
    return PieceEncoder(path)
