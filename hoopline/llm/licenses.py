"""Which licence each file of a source tree stands under.

SPDX identifiers are read as they stand. Otherwise the lines, comment blocks
and paragraphs of a file that speak of a licence, and the whole file, are
matched to short notices, standard headers and full licence texts by the cosine
of their TF-IDF vectors. A file without a notice of its own
inherits the licence file of its nearest ancestor folder, found by joining on
paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from importlib import resources

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopline.operators.joins import broadcast_if_small

#: Short notices that name a licence, as files carry them.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
#: What licences ask to be put at the top of source files.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _GNU_HEADER.format(name="GNU General Public License", version="2"),
    "GPL-3.0": _GNU_HEADER.format(name="GNU General Public License", version="3"),
    "AGPL-3.0": _GNU_HEADER.format(name="GNU Affero General Public License", version="3"),
    "LGPL-2.1": _GNU_HEADER.format(name="GNU Lesser General Public License", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(name="GNU Lesser General Public License", version="3"),
}
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(?[\w.+:-]+\)?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[\w.+:-]+\)?)*)")
#: Comments, and lines between blank ones.
_BLOCKS = (
    re.compile(r"/\*.*?\*/|\"{3}.*?\"{3}|'{3}.*?'{3}|<!--.*?-->|(?:^[ \t]*(?:#|//|--|;|%)[^\n]*\n?)+", re.DOTALL | re.MULTILINE),
    re.compile(r"(?:^[^\n]*\S[^\n]*\n?)+", re.MULTILINE),
)
#: Whose work it is says nothing about the licence.
_HOLDER = re.compile(r"^\W*(?:copyright\b|\(c\)|all rights reserved)[^\n]*$", re.IGNORECASE | re.MULTILINE)
_WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
_NOTICE = re.compile(r"licen[sc]e|public domain|copyright|spdx", re.IGNORECASE)
_LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([._-].*)?$"


def standard_templates() -> list[tuple[str, str]]:
    """Names and texts: short notices, headers and full licence texts."""
    folder = resources.files(__package__) / "license_texts"
    texts = {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8") for file in folder.iterdir() if file.name.endswith(".txt")}
    # The Affero licence is the GPL by another name but for one section.
    texts["AGPL-3.0"] = re.sub(r"(?i)(GNU)(\s+General)", r"\1 Affero\2", texts["GPL-3.0"])
    return [*TEMPLATES.items(), *HEADERS.items(), *texts.items()]


def scan_licenses(files: DataFrame, templates: dict[str, str] | None = None, least_cosine: float = 0.8) -> DataFrame:
    """The licence of every file.

    ``files`` has ``path`` (folders separated by ``/``) and ``text``. A file's
    first SPDX identifier is its licence, with a cosine of 1. In other files,
    every line, comment and paragraph that speaks of a licence, and the whole
    text, are compared with the ``templates`` (name to text; by default
    :func:`standard_templates`); the best match of ``least_cosine`` or more is
    the file's licence. Word weights come from the lines of all files that
    speak of a licence.

    Returns ``file`` (the input row), ``license`` (null if none applies),
    ``cosine`` of the file's own notice, and ``inherited_from``: the folder of
    the licence file if the notice is not the file's own. The licence file is
    the first by name where a folder has several. Null or empty texts have no
    notice; a null path inherits nothing.
    """
    known = [*templates.items()] if templates else standard_templates()
    vocabulary = sorted({word for _, text in known for word in _words(text)})
    counts = files.select("text").mapInArrow(_counter(vocabulary), "word string, lines long").groupBy("word").agg(F.sum("lines").alias("lines"))
    match = F.pandas_udf(_matcher(known, {row.word: row.lines for row in counts.collect()}, least_cosine), "license string, cosine double")
    folder, name = F.regexp_replace("path", "/?[^/]*$", ""), F.element_at(F.split("path", "/"), -1)
    licences = (
        files.where(name.rlike(_LICENCE_FILE))
        .select(folder.alias("ancestor"), name.alias("name"), match("text")["license"].alias("license"))
        .where("license is not null")
        .groupBy("ancestor")
        .agg(F.min(F.struct("name", "license"))["license"].alias("license"))
    )
    # Inheritance is settled per folder, so no text takes part in these joins.
    inherited = broadcast_if_small(
        files.where("path is not null")
        .select(folder.alias("folder"))
        .distinct()
        .select("folder", F.explode(_ancestors(F.col("folder"))).alias("ancestor"))
        .join(licences, "ancestor")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("ancestor").alias("depth"), "ancestor", "license")).alias("nearest"))
    )
    own = files.select(F.struct(*[files[c] for c in files.columns]).alias("file"), folder.alias("own_folder"), match("text").alias("own"))
    return own.join(inherited, F.col("own.license").isNull() & (F.col("own_folder") == F.col("folder")), "left").select(
        "file", F.coalesce("own.license", "nearest.license").alias("license"), "own.cosine", F.col("nearest.ancestor").alias("inherited_from")
    )


def _ancestors(folder: Column) -> Column:
    """The folder and all folders above it, down to the empty root."""
    parts = F.split(folder, "/")
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")))


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _notices(text: str | None) -> list[list[str]]:
    return [_words(line) for line in text.splitlines() if _NOTICE.search(line)] if text and _NOTICE.search(text) else []


def _passages(text: str) -> Iterator[list[str]]:
    """The words of comments, paragraphs and the whole of a text that speaks of a licence."""
    if _NOTICE.search(text) and "\n" in text.strip():
        for passage in {text, *(found for block in _BLOCKS for found in block.findall(text) if "\n" in found.strip() and _NOTICE.search(found))}:
            yield _words(_HOLDER.sub("", passage))


def _counter(vocabulary: list[str]):
    known = {*vocabulary, ""}  # the empty word counts all lines

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = Counter(w for batch in batches for text in batch.column("text").to_pylist() for notice in _notices(text) for w in known.intersection([*notice, ""]))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(lines), pa.string()), "lines": pa.array(list(lines.values()), pa.int64())})

    return count


def _matcher(templates: list[tuple[str, str]], lines: dict[str, int], least: float):
    total = lines.get("", 0)

    def vector(words: list[str]) -> dict[str, float]:
        weights = {w: n * (1 + math.log((1 + total) / (1 + lines.get(w, 0)))) for w, n in Counter(words).items()}
        length = math.sqrt(sum(x * x for x in weights.values())) or 1.0
        return {w: x / length for w, x in weights.items()}

    targets = [(name, vector(_words(_HOLDER.sub("", text)))) for name, text in templates]

    def best(words: Iterable[str]) -> tuple[float, str]:
        own = vector(list(words))
        return max((sum(x * target.get(w, 0.0) for w, x in own.items()), name) for name, target in targets)

    def match(texts: pd.Series) -> pd.DataFrame:
        known: dict[tuple[str, ...], tuple[float, str]] = {}
        rows = []
        for text in texts:
            if text and (identifier := _SPDX.search(text)):
                rows.append((identifier[1], 1.0))
                continue
            found = [best(words) for words in _passages(text or "")]
            for notice in map(tuple, _notices(text)):
                if notice not in known:
                    known[notice] = best(notice)
                found.append(known[notice])
            cosine, name = max(found, default=(0.0, None))
            rows.append((name, cosine) if cosine >= least else (None, None))
        return pd.DataFrame(rows, columns=["license", "cosine"]).astype({"cosine": "float64"})

    return match
