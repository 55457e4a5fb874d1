"""License notices in texts, found by templates with optional and replaceable regions.

Templates use the markup of published license lists:
``<<beginOptional>>...<<endOptional>>`` encloses wording that may be missing, and
``<<var;name="...";original="...";match="...">>`` stands for wording that may differ.
``match`` is either alternatives of one word each (``work|program``) or ``.{0,n}``
for up to n words.  A template becomes an automaton over words; a notice is
accepted only if all wording outside these regions is there, in order.
"""

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lower case for A-Z; a space for every other ASCII character but digits and a-z.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                   for b in range(256))

#: Phrases that name a license.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

#: License texts from the first words of the grant to the end of the disclaimer.  Curly quotes belong to their word.
MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files<<beginOptional>> (the
<<var;name="quoted";original="Software";match="software|“software”|work">>)<<endOptional>>, to deal in the
<<var;name="thing";original="Software";match="software|work">> without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
<<var;name="thing";original="Software";match="software|work">>, and to permit persons to whom the
<<var;name="thing";original="Software";match="software|work">> is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice<<beginOptional>> (including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the
<<var;name="thing";original="Software";match="software|work">>.

THE <<var;name="thing";original="SOFTWARE";match="software|work">> IS PROVIDED
<<var;name="as";original="AS";match="as|“as">> <<var;name="is";original="IS";match="is|is”">>, WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
<<var;name="infringement";original="NONINFRINGEMENT";match="noninfringement|non">><<beginOptional>> INFRINGEMENT
<<endOptional>>. IN NO EVENT SHALL <<var;name="holder";original="THE AUTHORS OR COPYRIGHT HOLDERS";match=".{0,20}">> BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE <<var;name="thing";original="SOFTWARE";match="software|work">> OR THE USE OR OTHER DEALINGS
IN THE <<var;name="thing";original="SOFTWARE";match="software|work">>.
"""
BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

<<beginOptional>><<var;name="bullet";original="1.";match="1|a|i">><<endOptional>> Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.

<<beginOptional>><<var;name="bullet";original="2.";match="2|b|ii">><<endOptional>> Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
other materials provided with the distribution.
"""
BSD_ENDORSEMENT = """
<<beginOptional>><<var;name="bullet";original="3.";match="3|c|iii">><<endOptional>> Neither the
<<var;name="name";original="name";match="name|names">>
<<var;name="holder";original="of the copyright holder";match=".{0,20}">> nor the names of
<<var;name="whose";original="its";match=".{0,5}">> contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <<var;name="holder";original="THE COPYRIGHT HOLDERS AND CONTRIBUTORS";match=".{0,20}">>
<<var;name="as";original="AS";match="as|“as">> <<var;name="is";original="IS";match="is|is”">> AND ANY <<var;name="express";original="EXPRESS";match="express|expressed">> OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL <<var;name="holder";original="THE COPYRIGHT HOLDER OR CONTRIBUTORS";match=".{0,20}">> BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

#: Notices and license texts with their exact licenses.
TEMPLATES = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0<<beginOptional>> (the "License")<<endOptional>>',
    "MIT": '<<var;name="verb";original="Released";match="released|licensed|distributed|available">> under the '
           "<<beginOptional>>terms of the <<endOptional>>MIT License",
    "MIT-grant": MIT_GRANT,
    "GPL-2.0": "GNU General Public License<<beginOptional>> as published by the Free Software Foundation; either"
               "<<endOptional>><<beginOptional>>,<<endOptional>> version 2",
    "GPL-3.0": "GNU General Public License<<beginOptional>> as published by the Free Software Foundation, either"
               "<<endOptional>> version 3",
    "CC-BY-4.0": "licensed under <<beginOptional>>a <<endOptional>>CC BY 4.0",
    "CC-BY-SA-4.0": "licensed under <<beginOptional>>a <<endOptional>>CC BY-SA 4.0",
    "CC-BY-NC-4.0": "licensed under <<beginOptional>>a <<endOptional>>CC BY-NC 4.0",
    "BSD-2-Clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER,
}

MARKUP = re.compile(r"<<(beginOptional|endOptional|var;.*?)>>", re.DOTALL)


def words_of(text: bytes | None) -> list[bytes]:
    """Words in lower case: runs of ASCII letters, digits and anything beyond ASCII."""
    return (text or b"").translate(WORD_BYTES).split()


class Automaton:
    """All templates as one automaton over words; state 0 is the start."""

    def __init__(self, templates: dict[str, str]):
        self.by_word: list[dict[bytes, set[int]]] = [{}]
        self.by_any: list[set[int]] = [set()]
        #: Per state: mandatory words read so far and in the whole template, and the label accepted there.
        self.progress: list[float] = [0.0]
        self.accepts: dict[int, str] = {}
        for label, template in templates.items():
            self.add(label, template)

    def state(self) -> int:
        self.by_word.append({})
        self.by_any.append(set())
        self.progress.append(0.0)
        return len(self.by_word) - 1

    def read(self, froms: set[int], word: bytes, into: int) -> None:
        for source in froms:
            self.by_word[source].setdefault(word, set()).add(into)

    def add(self, label: str, template: str) -> None:
        """Follow the template from left to right; ``ends`` are the states its wording so far may end in."""
        ends, outside, mandatory, made = {0}, [], 0, []
        pieces = MARKUP.split(template)
        for i, piece in enumerate(pieces):
            if i % 2 == 0:
                for word in words_of(piece.encode()):
                    into = self.state()
                    self.read(ends, word, into)
                    ends = {into}
                    mandatory += not outside
                    made.append((into, mandatory))
            elif piece == "beginOptional":
                outside.append(ends)
            elif piece == "endOptional":
                ends = ends | outside.pop()
            else:
                match = re.search(r'match="(.*?)"', piece, re.DOTALL)[1]
                if count := re.fullmatch(r"\.\{0,(\d+)\}", match):
                    last = ends
                    for _ in range(int(count[1])):
                        into = self.state()
                        for source in last:
                            self.by_any[source].add(into)
                        last = {into}
                        ends = ends | last
                        made.append((into, mandatory))
                else:
                    into = self.state()
                    for word in match.split("|"):
                        self.read(ends, word.lower().encode(), into)
                    ends = {into}
                    mandatory += not outside
                    made.append((into, mandatory))
        for state, read in made:
            self.progress[state] = read / mandatory
        for state in ends:
            self.accepts[state] = label

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int, int]], float]:
        """Every place (label, first word, last word) a template accepts, shortest wording, and the best progress."""
        places, best, starts = [], 0.0, self.by_word[0]
        for first in [i for i, word in enumerate(words) if word in starts]:
            states, found, at = {0}, set(), first
            while states and at < len(words):
                word = words[at]
                states = set().union(*(self.by_word[s].get(word, ()) for s in states), *(self.by_any[s] for s in states))
                for state in states:
                    best = max(best, self.progress[state])
                    label = self.accepts.get(state)
                    if label is not None and label not in found:
                        found.add(label)
                        places.append((label, first, at))
                at += 1
        return places, best


RESULT = "struct<n_words long, score double, places array<struct<label string, first long, last long>>>"


def license_places(text: Column, templates: dict[str, str] | None = None) -> Column:
    """``n_words``, ``score`` and ``places`` of the license wording in a text column.

    ``places`` has every place where a template (by default the phrases and the
    notices above) is accepted: its label and its first and last word, counted
    from 0.  ``score`` is the greatest share of a template's mandatory words
    found in order from where it starts: 1 if any is accepted.  NULL: no words.
    """
    chosen = {**PHRASES, **TEMPLATES} if templates is None else templates

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = Automaton(chosen)
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                places, score = automaton.scan(words)
                rows.append((len(words), score, [{"label": a, "first": b, "last": c} for a, b, c in places]))
            yield pd.DataFrame(rows, columns=["n_words", "score", "places"])

    return F.pandas_udf(scan, RESULT)(text.cast("binary"))
