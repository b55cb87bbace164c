"""Licences of files: by the notices in them, else by the licence file nearest above them.

Lines that speak of a licence, whole comments and whole texts are compared with short
notices, standard headers and full licence texts by the cosine of their TF-IDF vectors.
A file without a notice of its own takes the licence that the nearest directory above it
declares in a licence file.
"""

from __future__ import annotations

import math
import pkgutil
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tidemark.sources.staging import staged

#: Short notices by which licences are usually declared.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms are permitted under the 3-clause BSD License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
}
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the hope "
        "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
        "See the GNU {0}General Public License for more details. You should have received a copy of the GNU {0}General Public License along with this "
        "program. If not, see <https://www.gnu.org/licenses/>.")
#: Headers that the licences' authors ask to put into source files.
HEADERS = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may "
                  "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                  "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express "
                  "or implied. See the License for the specific language governing permissions and limitations under the License.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "GPL-3.0": _GNU.format(""),
    "LGPL-3.0": _GNU.format("Lesser "),
    "AGPL-3.0": _GNU.format("Affero "),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
               "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
}
#: Licences whose full text lies in license_texts.
FULL_TEXTS = ("Apache-2.0", "MIT", "BSD-3-Clause", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC-BY-SA-4.0", "CC0-1.0")
#: Licences told by the words in which they differ from a sister's full text.
SISTERS = {"AGPL-3.0": ("GPL-3.0", r"(?i)GNU General", "GNU Affero General"), "CC-BY-4.0": ("CC-BY-SA-4.0", r"(?i)-?ShareAlike", ""),
           "CC-BY-NC-4.0": ("CC-BY-SA-4.0", r"(?i)ShareAlike", "NonCommercial")}
#: Neighbouring lines that begin with a comment sign.
COMMENT_LINES = r"(?m)(?:^[ \t]*+(?:#|//|--|;|%|\*)[^\n]*+(?:\n|\Z))+"
#: Signs between which a comment stands.
COMMENT_SIGNS = (("/*", "*/"), ("<!--", "-->"))
#: A line without any of these is no notice.
NOTICE = r"(?i)licen[cs]e|\bcc[ -]?(by|0)\b|public domain|redistribution"
TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"
LICENSE_FILE = r"(?i)^(un)?licen[cs]e|^copying|^notice"


def terms(text: str) -> list[str]:
    return re.findall(TERM, text.lower())


def all_templates() -> dict[str, list[str]]:
    """Short notice, header and full text of each licence, as far as it has them."""
    full = {name: pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode() for name in FULL_TEXTS}
    full |= {name: re.sub(old, new, full[sister]) for name, (sister, old, new) in SISTERS.items()}
    return {name: [text, *(x[name] for x in (HEADERS, full) if name in x)] for name, text in TEMPLATES.items()}


def notices(text: str | None) -> list[str]:
    return [line for line in (text or "").split("\n") if re.search(NOTICE, line)] if re.search(NOTICE, text or "") else []


def comments(text: str) -> Iterator[str]:
    """Comments between signs, and neighbouring comment lines; in time linear in the text, also where signs are never closed."""
    for opening, closing in COMMENT_SIGNS:
        begin = text.find(opening)
        while begin >= 0 and (end := text.find(closing, begin + len(opening))) >= 0:
            yield text[begin:end + len(closing)]
            begin = text.find(opening, end + len(closing))
    yield from re.findall(COMMENT_LINES, text)


def passages(text: str | None) -> list[str]:
    """What may declare a licence: single notices, comments with a notice, and the whole text; lines on copyright holders aside."""
    found = notices(text)
    if not found:
        return []
    rest = re.sub(r"(?im)^[^\w\n]*+copyright\b[^\n]*[0-9]{4}[^\n]*$", "#", text)
    return list(dict.fromkeys([*found, *(c for c in comments(rest) if re.search(NOTICE, c)), rest]))


class Matcher:
    """Templates as unit TF-IDF vectors; a term that no template has weighs as one seen once."""

    def __init__(self, templates: dict[str, list[str]], seen: dict[str, int], n: int):
        self.unseen = math.log(1 + n)
        self.weight = {t: math.log((1 + n) / (1 + seen.get(t, 0))) + 0.1 for texts in templates.values() for text in texts for t in terms(text)}
        self.vectors = [(name, self.vector(text)) for name, texts in templates.items() for text in texts]

    def vector(self, text: str) -> dict[str, float]:
        v = {t: c * self.weight.get(t, self.unseen) for t, c in Counter(terms(text)).items()}
        length = math.sqrt(sum(x * x for x in v.values())) or 1.0
        return {t: x / length for t, x in v.items()}

    def best(self, text: str | None) -> tuple[str | None, float]:
        """The licence with the template most like one of the text's passages, and the cosine (0 without notices)."""
        found = [(sum(x * v.get(t, 0.0) for t, x in own.items()), name)
                 for own in map(self.vector, passages(text)) for name, v in self.vectors]
        cosine, name = max(found, default=(0.0, None))
        return name, min(cosine, 1.0)


def fit_matcher(files: DataFrame, text: str = "text", templates: dict[str, list[str]] | None = None) -> Matcher:
    """Weights of the templates' terms from all notices of the corpus: as many numbers as terms, however many files."""
    def count(batches):
        for batch in batches:
            lines = [set(terms(line)) & known for t in batch["text"] for line in notices(t)]
            sums = Counter(t for line in lines for t in line)
            yield pd.DataFrame({"term": ["", *sums], "n": [len(lines), *sums.values()]})

    templates = templates or all_templates()
    known = {t for texts in templates.values() for text in texts for t in terms(text)}
    sums = files.select(F.col(text).alias("text")).where(F.col("text").rlike(NOTICE)).mapInPandas(count, "term string, n long")
    seen = {r["term"]: r["n"] for r in sums.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return Matcher(templates, seen, seen.pop("", 0))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", keep: tuple[str, ...] = (), least: float = 0.75,
                  templates: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per row of ``files``: ``keep``, path, license, similarity, and ``declared_in``.

    ``declared_in`` is the file's own path if a notice in it is at least ``least`` alike to a
    template, else the nearest directory above (or around) it with such a licence file; the
    best match there counts, ties going to the first name.  Without either, license and
    declared_in are null and similarity is 0.  A null path has no directory; a null text no notice.
    """
    matcher = fit_matcher(files, text, templates)

    def match(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([matcher.best(t) for t in texts], columns=["license", "similarity"])

    own = staged(files.select(*keep, F.col(path).alias("path"), F.pandas_udf(match, "license string, similarity double")(text).alias("own"))
                 .withColumn("directory", _directory(F.col("path"))))
    sure = F.col("own.similarity") >= least
    rank = F.struct("own.similarity", F.col("own.license"))
    declared = (own.where(sure & F.regexp_extract("path", "[^/]*$", 0).rlike(LICENSE_FILE)).groupBy("directory")
                .agg(F.max_by("own", rank).alias("above")))
    # Directories, not files, look for the nearest declaration above them.
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above_it")))
    climbs = (own.select("directory").distinct().where("directory IS NOT NULL")
              .select("directory", F.explode(F.array_append(ancestors, F.struct(F.lit(0).alias("depth"), F.lit("").alias("above_it")))).alias("a")).distinct())
    nearest = (climbs.join(declared.withColumnRenamed("directory", "place"), F.col("a.above_it") == F.col("place"))
               .groupBy("directory").agg(F.max_by(F.struct("place", "above"), "a.depth").alias("up")))
    found = own.join(nearest, "directory", "left")
    return found.select(*keep, "path", F.when(sure, F.col("own.license")).otherwise(F.col("up.above.license")).alias("license"),
                        F.when(sure, F.col("own.similarity")).otherwise(F.coalesce("up.above.similarity", F.lit(0.0))).alias("similarity"),
                        F.when(sure, F.col("path")).otherwise(F.col("up.place")).alias("declared_in"))
