"""Licence notices in documents, confirmed by wording and told apart by conditional compression.

Texts are compared as words, so line ends, comment signs and hard wraps do not matter. Around every cue,
each notice whose words are there is laid over the text, and the exact differences decide whether it is
quoted. Where several fit one place equally well, the one that saves most as a raw zstandard dictionary
for the quote is taken.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tidewell.llm.common import slices
from tidewell.sources.tables import read_table



def _gnu(name: str, version: str, work: str = "program") -> list[tuple[str, str]]:
    """The standard headers of a GNU licence, with and without later versions, each also without its warranty part."""
    start = f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name}"
    end = (f" This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
           f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.")
    short = {"L": "LGPL-", "A": "AGPL-", "G": "GPL-"}[name[0]] + (version if "." in version else version + ".0")
    later = (f"{start} as published by the Free Software Foundation; either version {version} of the License, or (at your option) "
             "any later version.")
    only = f"{start}, version {version}, as published by the Free Software Foundation."
    return [(f"{short}-or-later", later), (f"{short}-or-later", later + end), (f"{short}-only", only), (f"{short}-only", only + end)]


_MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
              "associated documentation files (the \"Software\"), to deal in the Software without restriction")
_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
              "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
              "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
              "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
              "distribution.")
_BSD_THIRD = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")
_BSD_END = (" THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
            "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
            "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
            "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
            "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
            "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
            "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

#: Notices, standard headers and short licence texts by SPDX identifier, or several joined by OR.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR "
            "IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
            "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, "
            "WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE "
            "OR OTHER DEALINGS IN THE SOFTWARE."),
    ("BSD-2-Clause", _BSD_START + _BSD_END),
    ("BSD-3-Clause", _BSD_START + _BSD_THIRD + _BSD_END),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
                   "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                   "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
                   "specific language governing permissions and limitations under the License."),
    *_gnu("General Public License", "2"),
    *_gnu("General Public License", "3"),
    *_gnu("Lesser General Public License", "2.1", "library"),
    *_gnu("Lesser General Public License", "3"),
    *_gnu("Affero General Public License", "3"),
    ("Apache-2.0 OR MIT", "Licensed under either of Apache License, Version 2.0 or MIT license at your option."),
    ("Apache-2.0 OR MIT", "Licensed under the Apache License, Version 2.0 or the MIT License."),
    ("Apache-2.0 OR MIT", "Licensed under the MIT License or the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
]
#: What every notice holds; its words may stand on different lines.
CUE = r"(?i)licen[cs]e|hereby[\W_]+granted|public[\W_]+domain|redistributions?[\W_]+(?:and|of|in)[\W_]|free[\W_]+software"
_CUE = re.compile(CUE)
_WORD = re.compile(r"[^\W_]+(?:[.-]\w+)*")
#: Words that name a licence, without which a notice is not quoted.
_NAMING = {"mit", "apache", "mozilla", "lesser", "affero", "bsd-style", "cc0", "by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"}
#: The share of a notice's words that may differ.
MAX_DIFFERENT = 0.2


class Quote(NamedTuple):
    """A notice found in a text: its words are ``first`` to ``end``, and ``score`` counts equal less differing ones."""

    score: int
    saving: float
    licence: str
    first: int
    end: int
    differences: list[str]


class Matcher:
    """Finds the notices that a text quotes."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.alone = zstandard.ZstdCompressor(level=3)
        self.known = []
        for name, text in notices:
            raw = zstandard.ZstdCompressionDict(text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words = _WORD.findall(text.lower())
            self.known.append((name, words, Counter(words), zstandard.ZstdCompressor(level=3, dict_data=raw)))
        self.reach = 2 * max(len(words) for _, words, _, _ in self.known)

    def _quote(self, name: str, want: list[str], words: list[str], press: zstandard.ZstdCompressor) -> Quote | None:
        """Where ``words`` quote a notice best, if they do."""
        a, b, size = SequenceMatcher(None, want, words, autojunk=False).find_longest_match()
        spare = int(MAX_DIFFERENT * len(want))
        low = max(0, b - a - spare)
        part = words[low:b + len(want) - a + spare]
        runs = [r for r in SequenceMatcher(None, want, part, autojunk=False).get_matching_blocks() if r.size]
        # A few words that agree far from the rest do not belong to the quote.
        while len(runs) > 1 and runs[1].b - runs[0].b - runs[0].size > runs[0].size:
            del runs[0]
        while len(runs) > 1 and runs[-1].b - runs[-2].b - runs[-2].size > runs[-1].size:
            del runs[-1]
        if not runs:
            return None
        first, end = runs[0].b, runs[-1].b + runs[-1].size
        same_want = {k for r in runs for k in range(r.a, r.a + r.size)}
        same_part = {k for r in runs for k in range(r.b, r.b + r.size)}
        lacking = [w for k, w in enumerate(want) if k not in same_want]
        added = [part[k] for k in range(first, end) if k not in same_part]
        if max(len(lacking), len(added)) > MAX_DIFFERENT * len(want) or _NAMING.intersection(lacking):
            return None
        raw = " ".join(part[first:end]).encode()
        saving = 1 - len(press.compress(raw)) / len(self.alone.compress(raw))
        return Quote(len(same_want) - len(lacking) - len(added), saving, name, low + first, low + end,
                     ["-" + w for w in lacking] + ["+" + w for w in added])

    def match(self, words: list[str]) -> list[Quote]:
        """All notices quoted in lower-case ``words``, in order and without overlap.

        Every notice is tried that has enough of its words there. Versions are words like any others,
        so a notice with another version differs.
        """
        have, found = Counter(words), []
        for name, want, count, press in self.known:
            if (count & have).total() >= (1 - MAX_DIFFERENT) * len(want) and (quote := self._quote(name, want, words, press)):
                found.append(quote)
        if not found:
            return []
        best = max(found, key=lambda q: q[:2])
        after = [q._replace(first=q.first + best.end, end=q.end + best.end) for q in self.match(words[best.end:])]
        return [*self.match(words[:best.first]), best, *after]

    def _quotes(self, words: list[str]) -> Iterator[Quote]:
        """As ``match``, in overlapping parts, so that the work grows with the length of the text."""
        at, size = 0, 4 * self.reach
        while at < len(words):
            follow = at + size - self.reach if at + size < len(words) else len(words)
            for quote in self.match(words[at:at + size]):
                if at + quote.first < follow:
                    yield quote._replace(first=at + quote.first, end=at + quote.end)
                    follow = max(follow, at + quote.end)
            at = follow

    def notices(self, text: str) -> list[dict]:
        """The notices of a whole text; only words in reach of a cue are looked at."""
        words = list(_WORD.finditer(text))
        starts = [w.start() for w in words]
        stretches = []
        for cue in _CUE.finditer(text):
            at = bisect_right(starts, cue.start())
            low, high = max(0, at - self.reach), min(len(words), at + self.reach)
            if stretches and low <= stretches[-1][1]:
                stretches[-1][1] = high
            else:
                stretches.append([low, high])
        found = []
        for low, high in stretches:
            for quote in self._quotes([w[0].lower() for w in words[low:high]]):
                start, end = starts[low + quote.first], words[low + quote.end - 1].end()
                end += text[end:end + 1] in (".", "!")
                found.append({"start": start, "licence": quote.licence, "saving": quote.saving,
                              "differences": quote.differences, "text": text[start:end]})
        return found


def licence_notices(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licence notices in every whole text of ``docs`` (doc_id, text).

    Returns doc_id, n_notices, licences (distinct identifiers, sorted) and notices (start in code
    points, licence, saving, differences, text). A text without notices, or null, has none.
    """
    notices = notices or NOTICES
    notice = pa.struct([("start", pa.int64()), ("licence", pa.string()), ("saving", pa.float64()),
                        ("differences", pa.list_(pa.string())), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(notices)
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            likely = pc.fill_null(pc.match_substring_regex(texts, CUE), False).to_pylist()
            rows = [matcher.notices(text.as_py()) if look else [] for text, look in zip(texts, likely)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(r) for r in rows], pa.int64()),
                 pa.array([sorted({i for n in r for i in n["licence"].split(" OR ")}) for r in rows], pa.list_(pa.string())),
                 pa.array(rows, pa.list_(notice))], names=["doc_id", "n_notices", "licences", "notices"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_notices long, licences array<string>, notices array<struct<start: long, licence: string, "
             "saving: double, differences: array<string>, text: string>>")


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document of the table."""
    return licence_notices(read_table(spark, root, "documents"))
