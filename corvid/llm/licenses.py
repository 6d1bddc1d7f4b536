"""Licence scans: runs of words of a text compared with licence texts, file headers and notices.

A run of words matches a template by the Dice coefficient of their word bigrams.  Runs
start at any word and are as long as a match allows, so a notice is found inside a longer
line, across line breaks and behind comment signs.  Where runs overlap, the template that
explains most of the words wins: the text of one licence often holds much of another's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import repeat
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from corvid.session import ship_package
from corvid.tables import read_table

#: Usual notices, by SPDX identifier.  Each has at least four bigrams: of a shorter one,
#: words that name no licence would reach the threshold.
NOTICES = {
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache 2.0 License."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License."],
    "CC0-1.0": ["This work is released under CC0 1.0.", "This work is dedicated to the public domain under CC0 1.0 Universal."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "ISC": ["Released under the ISC License."],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
#: Name and version in the header that the GNU licences ask for at the start of a file.
GNU_HEADERS = {
    "AGPL-3.0": ("Affero General", "3"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
}
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {0} Public License as published by the Free Software Foundation, either version {1} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License
for more details. You should have received a copy of the GNU {0} Public License along with this program."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""
THRESHOLD = 0.8
#: Lengths of runs that are tried for each template; every length for a notice.
LENGTHS = 24
WORD = re.compile(r"[^\W_]+")


def license_templates() -> dict[str, list[str]]:
    """Full texts, file headers and notices, by SPDX identifier."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        found.setdefault(file.stem, []).append(file.read_text(encoding="utf-8"))
    for name, (kind, version) in GNU_HEADERS.items():
        found[name].append(GNU_HEADER.format(kind, version))
    found["Apache-2.0"].append(APACHE_HEADER)
    for short, long in CREATIVE_COMMONS.items():
        for version, area in CREATIVE_COMMONS_VERSIONS.items():
            found[f"CC-{short}-{version}"] = [
                f"Licensed under CC {short} {version}.",
                f"This work is licensed under a Creative Commons {long} {version} {area} License."]
    return found


class Templates:
    """Licence templates as counts of numbered bigrams."""

    def __init__(self, texts: Mapping[str, Sequence[str]], threshold: float = THRESHOLD):
        self.threshold = threshold
        pairs = [(name, text) for name in sorted(texts) for text in texts[name]]
        self.names = [name for name, _ in pairs]
        self.words: dict[str, int] = {}
        for _, text in pairs:
            for word in WORD.findall(text.lower()):
                self.words.setdefault(word, len(self.words) + 1)
        codes = [self._codes(text) for _, text in pairs]
        self.codes = np.unique(np.concatenate([*codes, np.empty(0, np.int64)]))
        #: How often each bigram (row) is in each template (column).
        self.counts = np.zeros((len(self.codes), len(pairs)), np.int32)
        for i, own in enumerate(codes):
            np.add.at(self.counts[:, i], np.searchsorted(self.codes, own), 1)
        self.sizes = self.counts.sum(axis=0)
        # 2 common / (a + b) >= t, where common <= a, takes b t / (2 - t) common bigrams.
        self.least = self.sizes * (threshold / (2 - threshold)) - 1e-9

    def _codes(self, text: str) -> np.ndarray:
        """One number per bigram; words that are in no template have number 0."""
        found = map(self.words.get, map(itemgetter(0), WORD.finditer(text.lower())), repeat(0))
        numbers = np.fromiter(found, np.int64)
        return numbers[:-1] * (len(self.words) + 1) + numbers[1:]

    def _runs(self, places: np.ndarray, bigrams: np.ndarray, template: int) -> np.ndarray:
        """Rows (gain, dice, template, start, end): for each start, the best run that matches the template.

        The gain is the number of common bigrams less those that only one side has.
        """
        counts, size = self.counts[:, template], int(self.sizes[template])
        own = counts[bigrams] > 0
        places, bigrams = places[own], bigrams[own]
        at = np.arange(len(places))
        # A bigram counts in a run unless the run already holds as many of it as the template.
        order = np.argsort(bigrams, kind="stable")
        earlier = at - counts[bigrams[order]]
        same = (earlier >= 0) & (bigrams[order[earlier]] == bigrams[order])
        after = np.empty(len(places), np.int64)
        after[order] = np.where(same, order[earlier] + 1, 0)
        best = np.full((len(places), 5), -np.inf)
        longest = int(size * (2 - self.threshold) / self.threshold + 1e-9)
        for length in np.unique(np.linspace(np.ceil(self.least[template]), longest, LENGTHS).astype(int)):
            first = np.maximum(after, np.searchsorted(places, places - length, "right"))
            change = np.bincount(first, minlength=len(places) + 1) - np.bincount(at + 1, minlength=len(places) + 1)
            common = np.cumsum(change)[:-1]
            end = places[np.searchsorted(places, places + length) - 1] + 1
            both = end - places + size
            dice = 2 * common / both
            gain = np.where(dice >= self.threshold, 3 * common - both, -np.inf)
            better = gain > best[:, 0]
            best[better] = np.column_stack((gain, dice, np.full(len(places), template), places, end))[better]
        return best[best[:, 0] > -np.inf]

    def find(self, text: str | None) -> dict[str, float]:
        """The licences that the text holds, each with its highest coefficient."""
        codes = self._codes(text or "")
        if not len(codes) or not len(self.codes):
            return {}
        bigrams = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        places = np.flatnonzero(self.codes[bigrams] == codes)
        bigrams = bigrams[places]
        kinds, seen = np.unique(bigrams, return_counts=True)
        common = np.minimum(self.counts[kinds], seen[:, None]).sum(axis=0)
        near = np.flatnonzero((common >= self.least) & (common > 0))
        if not len(near):
            return {}
        runs = np.concatenate([self._runs(places, bigrams, i) for i in near])
        # Of equal runs the last name wins, which is that of the newest version.
        runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))[::-1]]
        taken, found = np.zeros(len(codes), bool), {}
        for _, dice, template, start, end in runs.tolist():
            run = taken[int(start):int(end)]
            if 2 * np.count_nonzero(run) < len(run):
                run[:] = True
                name = self.names[int(template)]
                found[name] = max(dice, found.get(name, 0.0))
        return found


def find_licenses(docs: DataFrame, texts: Mapping[str, Sequence[str]] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, licenses, dice) for every row of ``docs``.

    ``licenses`` lists the names of all templates that a run of words matches best, sorted,
    and ``dice`` is the highest coefficient (0 for none).  ``texts`` has the templates of
    each name, those of ``license_templates`` by default.  Null and empty texts have none.
    Rows that repeat each get their own result; other columns are not read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(Templates(license_templates() if texts is None else texts, threshold))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [shared.value.find(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([sorted(f) for f in found], pa.list_(pa.string())),
                 pa.array([max(f.values(), default=0.0) for f in found], pa.float64())], ["doc_id", "licenses", "dice"])

    return docs.selectExpr("cast(doc_id AS long) doc_id", "text").mapInArrow(
        batches, "doc_id long, licenses array<string>, dice double")


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notices in every document."""
    return find_licenses(read_table(spark, tables, "documents"))
