"""Licences of source files: passages matched to templates by TF-IDF cosine, and inherited from directories above.

A licence has templates of three kinds: its full text, the header it asks
files to carry, and short notices that name it. Each is compared with the
passages of its own length in a file, so that what else the file holds does not
matter. Terms weigh by how few licences use them, which does not depend on the
files scanned. A file without a licence of its own takes that of the nearest
directory above it that has a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib import resources
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.storage import written

MIN_SIMILARITY = 0.75  # other licences, such as the Affero GPL, come up to 0.72 close
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)(\.\w+)?$"
NOTICE = r"(?i)licen[sc]|copyright"
TERM = re.compile(r"[^\W_]+(?:\.\d+)*")
STEPS = 16  # passages start at every sixteenth of a template's length

# The notices by which these licences are usually named in files, one a line.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.\nApache License 2.0\nSPDX-License-Identifier: Apache-2.0",
    "BSD-2-Clause": "BSD 2-Clause License\nSimplified BSD License\nSPDX-License-Identifier: BSD-2-Clause",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.\n"
                    "BSD License\nBSD 3-Clause License\nSPDX-License-Identifier: BSD-3-Clause",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.\nGPL version 2 license\nGPLv2 license\nSPDX-License-Identifier: GPL-2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.\nGPL version 3 license\nGPLv3 license\nSPDX-License-Identifier: GPL-3.0",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1\nLGPL version 2.1 license\nSPDX-License-Identifier: LGPL-2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3\nLGPL version 3 license\nSPDX-License-Identifier: LGPL-3.0",
    "MIT": "Released under the MIT License.\nMIT License\nSPDX-License-Identifier: MIT",
    "MPL-2.0": "Mozilla Public License, version 2.0\nMPL 2.0 license\nSPDX-License-Identifier: MPL-2.0",
}

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by the Free Software "
    "Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed in the hope that it will be "
    "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details."
)
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain '
                  "a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed "
                  'under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
                  "the specific language governing permissions and limitations under the License.",
    "GPL-2.0": GNU_HEADER.format("GNU General Public License", "2"),
    "GPL-3.0": GNU_HEADER.format("GNU General Public License", "3"),
    "LGPL-2.1": GNU_HEADER.format("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("GNU Lesser General Public License", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
               "You can obtain one at https://mozilla.org/MPL/2.0/.",
}

# The Creative Commons licences share their wording; the text is its opening paragraph, which names the licence.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
COMMONS_TEXT = (
    "Creative Commons {0} 4.0 International Public License. By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms "
    'and conditions of this Creative Commons {0} 4.0 International Public License ("Public License"). To the extent this Public License may be interpreted as a '
    "contract, You are granted the Licensed Rights in consideration of Your acceptance of these terms and conditions, and the Licensor grants You such rights in "
    "consideration of benefits the Licensor receives from making the Licensed Material available under these terms and conditions."
)
for _code, _name in CREATIVE_COMMONS.items():
    TEMPLATES[f"CC-{_code}-4.0"] = (
        f"Licensed under CC {_code} 4.0.\nThis work is licensed under a Creative Commons {_name} 4.0 International License.\nSPDX-License-Identifier: CC-{_code}-4.0"
    )


class Template(NamedTuple):
    license: str
    kind: int  # 2 full text, 1 header, 0 short notice
    n_terms: int
    weights: np.ndarray  # of every known term, of unit length


def _terms(text: str) -> list[str]:
    return TERM.findall(text.lower())


def all_templates() -> list[tuple[str, int, str]]:
    """``(license, kind, text)`` of every template."""
    texts = [(f.name.removesuffix(".txt"), 2, f.read_text("utf-8")) for f in resources.files("gatehouse.llm").joinpath("licenses").iterdir() if f.name.endswith(".txt")]
    texts += [(f"CC-{code}-4.0", 2, COMMONS_TEXT.format(name)) for code, name in CREATIVE_COMMONS.items()]
    return sorted(texts) + [(k, 1, t) for k, t in HEADERS.items()] + [(k, 0, line) for k, t in TEMPLATES.items() for line in t.split("\n")]


class LicenseMatcher:
    """Finds the licence of a text."""

    def __init__(self, templates: list[tuple[str, int, str]]):
        users: dict[str, set[str]] = {}
        for name, _, text in templates:
            for term in _terms(text):
                users.setdefault(term, set()).add(name)
        n = len({name for name, _, _ in templates})
        self.ids = {term: i for i, term in enumerate(users)}
        self.rarity = np.array([np.log((1 + n) / len(u)) for u in users.values()])
        self.rarest = np.log(1 + n)
        self.templates = []
        for name, kind, text in templates:
            terms = _terms(text)
            weights = np.zeros(len(users))
            for term, count in Counter(terms).items():
                weights[self.ids[term]] = count * self.rarity[self.ids[term]]
            self.templates.append(Template(name, kind, len(terms), weights / np.linalg.norm(weights)))

    def _closest(self, t: Template, ids: np.ndarray, rarity: np.ndarray, notices: np.ndarray) -> float:
        """The highest cosine of the template and a passage of its length that speaks of a licence; 0 if it is too low."""
        size = min(t.n_terms, len(ids))
        starts = np.arange(0, len(ids) - size + 1, max(1, size // STEPS))
        if starts[-1] < len(ids) - size:
            starts = np.append(starts, len(ids) - size)
        known = ids < len(t.weights)
        shared = np.where(known, t.weights[np.where(known, ids, 0)] * rarity[ids], 0)
        dot, low, notice = (np.r_[0, np.cumsum(x)] for x in (shared, rarity[ids] ** 2, notices))
        dot, low, notice = (x[starts + size] - x[starts] for x in (dot, low, notice))
        # A passage is at least as long a vector as if no term came twice, which bounds its cosine.
        bound = np.where(notice > 0, dot / np.sqrt(np.maximum(low, 1e-9)), 0)
        best = 0.0
        for i in np.argsort(-bound, kind="stable"):
            if bound[i] < max(best, MIN_SIMILARITY):
                break
            terms, counts = np.unique(ids[starts[i]:starts[i] + size], return_counts=True)
            best = max(best, dot[i] / np.linalg.norm(counts * rarity[terms]))
        return best if best >= MIN_SIMILARITY else 0.0

    def match(self, text: str) -> tuple[str | None, float | None]:
        """The licence and its similarity: full texts count before headers and those before notices, then the closest, then the first name."""
        others: dict[str, int] = {}
        terms = _terms(text)
        ids = np.array([self.ids[x] if x in self.ids else len(self.ids) + others.setdefault(x, len(others)) for x in terms], np.int64)
        notices = np.array(["licen" in x or "copyright" in x for x in terms], np.int64)
        if not notices.any():
            return None, None
        rarity = np.r_[self.rarity, np.full(len(others), self.rarest)]
        for kind in (2, 1, 0):
            found = [(-round(float(s), 6), t.license) for t in self.templates if t.kind == kind and (s := self._closest(t, ids, rarity, notices))]
            if found:
                return min(found)[1], -min(found)[0]
        return None, None


def scan_licenses(files: DataFrame) -> DataFrame:
    """One row per row of ``files(file_id, repository, path, text)``: ``file_id, license, similarity, inherited_from``.

    ``license`` is that of the template closest to a passage of the file, if
    their cosine is at least 0.75, else that of the nearest directory above
    with a licence file, whose path ``inherited_from`` gives, else null. Of
    several licence files in a directory the closest match counts. A null text
    has no licence of its own; a null repository or path inherits nothing.
    Rows that repeat an id are judged each.
    """
    matcher = files.sparkSession.sparkContext.broadcast(LicenseMatcher(all_templates()))

    @F.pandas_udf("license string, similarity double")
    def matched(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([matcher.value.match(t) if t else (None, None) for t in texts], columns=["license", "similarity"])

    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    rows = written(
        files.select(
            F.monotonically_increasing_id().alias("row"), "file_id", "repository", folder.alias("folder"), "path",
            F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False)).alias("is_license"),
            matched(F.when(F.col("text").rlike(NOTICE), F.col("text"))).alias("own"),
        ).select("*", "own.license", "own.similarity").drop("own")
    )
    folders = written(
        rows.where("is_license and license is not null").groupBy("repository", "folder")
        .agg(F.min(F.struct((-F.col("similarity")).alias("order"), "license", "path")).alias("of"))
    )
    parts = F.split("folder", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    inherited = (
        rows.where("license is null and path is not null").select("row", "repository", F.explode(F.array_distinct(above)).alias("folder"))
        .join(folders, ["repository", "folder"])
        .groupBy("row").agg(F.max(F.struct(F.length("folder").alias("depth"), "of")).alias("nearest"))
        .select("row", F.col("nearest.of.license").alias("above_license"), F.col("nearest.of.path").alias("above_path"))
    )
    return rows.join(inherited, "row", "left").select(
        "file_id", F.coalesce("license", "above_license").alias("license"), "similarity", F.when(F.col("license").isNull(), F.col("above_path")).alias("inherited_from")
    )
