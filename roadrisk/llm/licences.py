"""Finding licence notices in text by matching it against known notices with a suffix automaton."""

from __future__ import annotations

import functools
import itertools
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.automaton import SuffixAutomaton
from roadrisk.llm.words import ALPHANUMERIC, FOLDED_BYTES, grams, words

#: Phrases that name a licence wherever they stand, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Creative Commons licences: label and the elements of the name. Each has notices of its own, so that none passes for another.
_COMMONS = {"cc-by": (), "cc-by-nc": ("NonCommercial",), "cc-by-sa": ("ShareAlike",), "cc-by-nd": ("NoDerivatives",),
            "cc-by-nc-sa": ("NonCommercial", "ShareAlike"), "cc-by-nc-nd": ("NonCommercial", "NoDerivatives")}
#: How the elements are written.
_SPELLINGS = {"NonCommercial": ("NonCommercial", "Non-Commercial"), "ShareAlike": ("ShareAlike", "Share-Alike"),
              "NoDerivatives": ("NoDerivatives", "NoDerivs", "No-Derivatives", "No-Derivative-Works")}
#: Versions and what follows them in the name; the first is for notices without a version.
_VERSIONS = {"": "", "4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the
copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without
specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR
DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any
damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including
commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this
software must not be misrepresented; you must not claim that you wrote the original software. 2. Altered source versions must be
plainly marked as such, and must not be misrepresented as being the original software. 3. This notice may not be removed or
altered from any source distribution."""

#: Label and wording of notices, and the words in them that tell the licence from others.
#: Words are compared without case and punctuation.
NOTICES = (
    ("mit", "Released under the MIT License", "MIT License"),
    ("mit", "Released under the MIT Licence", "MIT Licence"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so", "deal in the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0", "Apache"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0", "apache"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "GNU General Public"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
     "GNU General Public"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met", "source and binary forms"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "Mozilla"),
    *((label, f"Licensed under {label} {version}", f"{label[3:]} {version[:1]}") for label in _COMMONS for version in _VERSIONS),
    *((label, f"licensed under a Creative Commons {name} {version} {scope} License", name)
      for label, elements in _COMMONS.items()
      for name in ("-".join(("Attribution", *spelled)) for spelled in itertools.product(*map(_SPELLINGS.get, elements)))
      for version, scope in _VERSIONS.items()),
    # Whole licence texts.
    ("mit", _MIT, "deal in the Software"),
    ("bsd", _BSD, "source and binary forms"),
    ("isc", _ISC, "with or without fee is hereby granted"),
    ("zlib", _ZLIB, "altered source versions"),
)

#: Words of the shortest match that counts towards a notice, and words that may lie between two.
LEAST_MATCH, GAP = 3, 12


def _tokens(texts) -> list[np.ndarray]:
    return [part.hashes[own] for part in words(pa.array(texts), ALPHANUMERIC, FOLDED_BYTES) for _, own in part]


@dataclass
class Scanner:
    """Matches token sequences against phrases and notices."""

    phrases: dict[str, str]
    notices: tuple[tuple[str, str, str], ...]
    ending: dict[int, list[tuple[str, int]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Phrases come last, so that a match is attributed to a notice where one has it.
        sequences = _tokens([text for _, text, _ in self.notices] + list(self.phrases))
        self.sizes = [len(s) for s in sequences]
        self.automaton = SuffixAutomaton([s.tolist() for s in sequences])
        self.pairs = np.unique(np.concatenate([grams(s, 2) for s in sequences]))
        # First and last place of the identifying words, in the references laid end to end.
        self.names = []
        for start, sequence, name in zip(self.automaton.starts, sequences, _tokens([name for *_, name in self.notices])):
            first = next((i for i in range(len(sequence)) if np.array_equal(sequence[i:i + len(name)], name)), None)
            if first is None:
                raise ValueError(f"notice {len(self.names)} lacks the words that are to identify it")
            self.names.append((start + first, start + first + len(name) - 1))
        self.places = self.automaton.places()
        for label, sequence in zip(self.phrases.values(), sequences[len(self.notices):]):
            *_, (_, state) = self.automaton.matches(sequence.tolist())
            self.ending.setdefault(state, []).append((label, len(sequence)))

    def runs(self, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of words in which every two neighbours stand together somewhere in the references."""
        pairs = grams(hashes, 2)
        known = self.pairs[np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)] == pairs
        edges = np.flatnonzero(np.diff(np.r_[False, known, False].astype(np.int8)))
        return zip(edges[::2].tolist(), (edges[1::2] + 1).tolist())

    def scan(self, hashes: np.ndarray, runs) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """Places of phrases (label, first word) and notices (label, first word, end, share of the notice that is there)."""
        places, matches, automaton = [], [], self.automaton
        for low, high in runs:
            before = (0, 0)
            for at, (length, state) in enumerate(automaton.matches(hashes[low:high].tolist()), low + 1):
                suffix = state
                while suffix > 0:
                    places += [(label, at - size) for label, size in self.ending.get(suffix, ()) if size <= length]
                    suffix = automaton.link[suffix]
                if length <= before[0] >= LEAST_MATCH:
                    matches.append((at - 1, *before))
                before = length, state
            if before[0] >= LEAST_MATCH:
                matches.append((high, *before))
        return places, self._chains(matches)

    def _chains(self, matches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Join matches that continue one notice in order, and keep chains that hold most of it and name its licence."""
        chains: dict[int, list[list[int]]] = {}
        for end, length, state in matches:
            # The words may stand in several notices, and in one of them more than once.
            for notice, places in itertools.groupby(self.places[state], lambda at: bisect_right(self.automaton.starts, at) - 1):
                if notice >= len(self.notices):
                    break
                own, places = chains.setdefault(notice, []), list(places)
                first, last = self.names[notice]
                following = [at for at in places if own and at - length >= own[-1][3]]
                at = following[0] if following else places[0]
                named = any(p - length < first and last <= p for p in places)
                if following and 0 <= end - length - own[-1][1] <= GAP:
                    own[-1][1:] = [end, own[-1][2] + length, at, own[-1][4] or named]
                else:
                    own.append([end - length, end, length, at, named])
        found = sorted((self.notices[n][0], first, end, min(1.0, covered / self.sizes[n]))
                       for n, own in chains.items() for first, end, covered, _, named in own if named and 2 * covered > self.sizes[n])
        merged: list[tuple[str, int, int, float]] = []
        for label, first, end, share in found:  # notices of one licence that overlap are one find
            if merged and merged[-1][0] == label and first < merged[-1][2]:
                _, first, before, most = merged.pop()
                end, share = max(end, before), max(share, most)
            merged.append((label, first, end, share))
        return merged


@functools.lru_cache(maxsize=1)
def scanner(notices: tuple[tuple[str, str, str], ...]) -> Scanner:
    """The scanner of this worker process."""
    return Scanner(PHRASES, notices)


def scan_licences(docs: DataFrame, notices: tuple[tuple[str, str, str], ...] = NOTICES) -> DataFrame:
    """Licence phrases and notices in every document.

    ``docs`` has doc_id and text. Words are runs of letters and digits, with A-Z
    in lower case; non-ASCII characters count as letters. Returns doc_id,
    n_words, phrases (label and first word of every place where a phrase's
    words stand together, from 0) and notices (label, first word, end and
    share, how much of the notice's wording is there, over one half). A notice
    only counts where the words are that tell its licence from others. Pass
    ``notices`` to look for other licences, in the form of :data:`NOTICES`.

    Null and empty texts have no words and no finds; rows are returned as often
    as they occur, whatever their doc_id; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_scanner = scanner(notices)
        place = pa.struct([("label", pa.string()), ("first", pa.int64())])
        notice = pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])
        for batch in batches:
            sizes, places, finds = [], [], []
            for part in words(batch["text"], ALPHANUMERIC, FOLDED_BYTES):
                for _, own in part:
                    found = own_scanner.scan(part.hashes[own], own_scanner.runs(part.hashes[own]))
                    sizes.append(own.stop - own.start)
                    places.append([{"label": a, "first": b} for a, b in found[0]])
                    finds.append([dict(zip(("label", "first", "end", "share"), n)) for n in found[1]])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(places, pa.list_(place)), pa.array(finds, pa.list_(notice))],
                names=["doc_id", "n_words", "phrases", "notices"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, phrases array<struct<label:string,first:long>>, "
             "notices array<struct<label:string,first:long,end:long,share:double>>")
