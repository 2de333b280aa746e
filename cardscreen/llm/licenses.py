"""Licenses of files, from their own headers or the nearest license above them.

Whole license files, the comments that head other files, and single lines that could state a license
are compared by TF-IDF cosine with full license texts, usual headers, SPDX lines and short statements.
The vectors are sparse: a text's terms meet the templates' terms through a join on the term, so only
terms that a template holds are weighed one by one, and a text's length counts all of its terms.
A file without a license of its own takes that of the nearest folder above it: every file asks for
each folder on its path, and the longest path that has a license wins.
"""

from __future__ import annotations

import pkgutil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardscreen.session import stored

# Short wording by which files and license texts name their license.
STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose"),
)
FULL_TEXTS = ("Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0")
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as
published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have
received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."""
GNU = (
    ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
GNU_DATES = {
    "GPL-2.0": "June 1991", "GPL-3.0": "29 June 2007", "LGPL-2.1": "February 1999", "LGPL-3.0": "29 June 2007", "AGPL-3.0": "19 November 2007",
}
# Licenses whose identifiers differ in one part only are all listed, so that none passes for another.
SPDX = (
    *("MIT MIT-0 ISC Apache-1.1 Apache-2.0 MPL-1.1 MPL-2.0 0BSD BSD-1-Clause BSD-2-Clause BSD-3-Clause BSD-4-Clause Zlib Unlicense".split()),
    *("BSL-1.0 EPL-1.0 EPL-2.0 CC0-1.0".split()),
    *(f"CC-BY{kind}-{version}" for kind in ("", "-SA", "-NC", "-ND", "-NC-SA", "-NC-ND") for version in ("2.0", "3.0", "4.0")),
)
GNU_SPDX = ("GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-1.0", "AGPL-3.0")
MIN_COSINE = 0.8
# Lines with none of these words can't state a license.
HINTS = r"(?i)licen[cs]|permission|copyright|public domain"
# Files that state the license of their folder.
LICENSE_FILES = r"(?i)^(un)?licen[cs]e|^copying"
# The comments and blank lines at the top of a file.
HEADER = r"""^(?:\s++|/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\"{3}[\s\S]*?\"{3}|(?:#|//|--|;|%)[^\n]*+)++"""
# Who holds the rights says nothing about the license, and rare names would outweigh its words.
HOLDERS = r"(?im)^\W*(?:copyright\b\W*(?:\(c\)|©|[0-9<\[{]|the regents)|\(c\)\s*[0-9]|©)[^\n]*|\ball rights reserved\b"


def templates() -> list[tuple[str, str]]:
    """License and text of everything that files are compared with."""
    full = {name: pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode() for name in FULL_TEXTS}
    # version 3 of the Affero license is that of the general one but for its name and a section
    full["AGPL-3.0"] = full["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    headers = [("Apache-2.0", APACHE_HEADER), ("MPL-2.0", MPL_HEADER)]
    headers += [(name, GNU_HEADER.format(title, version)) for name, title, version in GNU]
    titles = [(name, f"GNU {title} Version {version}{date}") for name, title, version in GNU for date in ("", f", {GNU_DATES[name]}")]
    spdx = [(name, name) for name in SPDX] + [(name, name + end) for name in GNU_SPDX for end in ("", "+", "-only", "-or-later")]
    return [*STATEMENTS, *full.items(), *headers, *titles, *((name, f"SPDX-License-Identifier: {tag}") for name, tag in spdx)]


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.regexp_replace(text, HOLDERS, "")), "[^a-z0-9]+"), lambda t: t != "")


def _split_join(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join to a table with one row per text ``key``. A new key column has both sides shuffled, so
    that adaptive execution can split a key with very many rows."""
    marked = lookup.withColumn("_key", F.concat(F.lit("#"), key)).drop(key)
    return rows.withColumn("_key", F.concat(F.lit("#"), key)).join(marked, "_key", how).drop("_key")


def match_texts(lines: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``line, license, score`` for the rows of ``lines``, distinct texts in ``text`` and their digests in
    ``line``, whose TF-IDF cosine to a template is ``min_cosine`` or more. Term weights come from all
    of these texts."""
    spark = lines.sparkSession
    known = spark.createDataFrame([(i, *t) for i, t in enumerate(templates())], "template int, license string, text string")
    total = lines.count() + 1
    terms = lambda df, *keys: df.select(*keys, F.explode(_terms(F.col("text"))).alias("term")).groupBy(*keys, "term").count()
    of_lines = terms(lines, "line")
    common = of_lines.groupBy("term").agg(F.count(F.lit(1)).alias("lines"))
    weight = (F.log((total + 1) / (F.coalesce("lines", F.lit(0)) + 1)) + 1) * F.col("count")
    weighed = _split_join(of_lines, common, "term").select("line", "term", weight.alias("w"))
    known = terms(known, "template", "license").join(common, "term", "left")
    known = known.select("template", "license", "term", weight.alias("t"))
    lengths = lambda df, key, w: df.groupBy(key).agg(F.sqrt(F.sum(F.col(w) * F.col(w))).alias(f"{w}_length"))
    # the templates are a short constant table
    dots = weighed.join(F.broadcast(known), "term").groupBy("line", "template", "license").agg(F.sum(F.col("w") * F.col("t")).alias("dot"))
    scored = dots.join(lengths(weighed, "line", "w"), "line").join(F.broadcast(lengths(known, "template", "t")), "template")
    score = F.round(F.col("dot") / F.col("w_length") / F.col("t_length"), 9)
    best = scored.groupBy("line").agg(F.min(F.struct((-score).alias("s"), F.col("license"))).alias("b"))
    return best.where(F.col("b.s") <= -min_cosine).select("line", "b.license", (-F.col("b.s")).alias("score"))


def file_licenses(
    files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """``id, path, license, score, stated_in``: the license of each file.

    ``stated_in`` is ``file`` for a license of its own, else the folder whose license file gives
    it, the nearest above; both are null when there is none. What a whole license file or header
    matches goes before its single lines. Of several licenses in a file or a folder the best match
    counts, then the first by name. A null text states nothing, a file with
    a null path inherits nothing, rows with the same id share what they state, rows without an id
    those with the same path and text, and an empty table gives an empty result.
    """
    text, path = F.col(text_col).cast("string"), F.col(path_col)
    name = F.regexp_extract(path, r"([^/]*)\z", 1)
    block = F.when(name.rlike(LICENSE_FILES), text).otherwise(F.regexp_extract(text, HEADER, 0))
    unit = lambda x, place: F.struct(F.lit(place).alias("place"), x.alias("text"))
    in_file = F.concat(F.array(unit(block, 1)), F.transform(F.split(text, "\n"), lambda x: unit(x, 2)))
    in_file = F.filter(in_file, lambda x: x["text"].rlike(HINTS))
    unnamed = F.md5(F.to_json(F.struct(path.alias("path"), text.alias("text"))))
    file = F.when(F.col(id_col).isNull(), unnamed).otherwise(F.concat(F.lit("#"), F.col(id_col).cast("string"))).alias("file")
    hinted = files.select(file, F.explode(in_file).alias("x")).select("file", "x.*", F.md5("x.text").alias("line"))
    hinted = stored(hinted, "license_lines")
    matched = match_texts(hinted.select("line", "text").distinct(), min_cosine)
    first = F.min(F.struct("place", (-F.col("score")).alias("s"), F.col("license"))).alias("_own")
    own = _split_join(hinted.select("file", "place", "line").distinct(), matched, "line").groupBy("file").agg(first)
    own = own.select("file", F.struct("_own.s", "_own.license").alias("_own"))

    folder = F.regexp_extract(path, r"^(.*)/[^/]*\z", 1)
    rows = files.select(F.col(id_col).alias("id"), file, path.alias("path"), folder.alias("folder"), name.rlike(LICENSE_FILES).alias("states"))
    rows = rows.join(own, "file", "left")
    stated = rows.where("states and _own is not null").groupBy("folder").agg(F.min("_own").alias("_given"))
    # each folder once asks all folders above it, itself included
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    asking = rows.where("folder is not null").select("folder").distinct().select(F.col("folder").alias("asker"), F.explode(F.array_distinct(above)).alias("folder"))
    given = _split_join(asking, stated.withColumn("_from", F.col("folder")), "folder")
    nearest = given.groupBy("asker").agg(F.max_by(F.struct("_from", "_given"), F.length("_from")).alias("_near"))
    found = _split_join(rows, nearest.withColumnRenamed("asker", "folder"), "folder", "left")
    license = F.coalesce("_own", "_near._given")
    return found.select(
        F.col("id").alias(id_col), "path", license["license"].alias("license"), (-license["s"]).alias("score"),
        F.when(F.col("_own").isNotNull(), "file").otherwise(F.col("_near._from")).alias("stated_in"),
    )
