"""Find licence notices in texts and name their family.

A logistic regression over words and word pairs tells licence families from
ordinary sentences.  It is trained on the paragraphs of common licences and on
short notices, each also with words left out, and on sentences of the corpus
itself; its probabilities are calibrated on notices held back from training.  A
prediction counts only if the passage also shares enough words with one of the
family's notices.

Whole paragraphs are classified, then their sentences and lines, since a notice
may stand inside other text.  A family is reported at the widest of these levels
at which it is recognised.  A paragraph that speaks like a licence, but in which
no family is recognised, is ``unknown``.

Only passages with a cue are scored.  That loses nothing: the cues hold the
beginnings of all phrases that licences are told by, and so many words of each
notice that a passage without any of them can't share enough words with it.
NULL and empty texts have no paragraphs.
"""

from __future__ import annotations

import json
import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "GNU General Public License Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see https://www.gnu.org/licenses/.",
    ],
    "mozilla": [
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "isc": [
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ],
    "public domain": [
        "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    "creative commons": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Released under CC BY-SA 4.0.",
        "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/by-sa/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.",
    ],
    "all rights reserved": [
        "All rights reserved.",
        "Copyright. All rights reserved. No part of this work may be reproduced without permission.",
    ],
}
ORDINARY = "ordinary text"
UNKNOWN = "unknown"
LEAST_SHARED = 0.6  # of a notice's words
LEAST_OWN = 0.5  # of the words of a paragraph of several sentences that is a notice as a whole

# How licences speak, also those without a notice above; each phrase has one of the beginnings.
BEGINNINGS = "licen[cs]|sublicen[cs]|lizenz|copyright|permission|rights|redistribut|warrant|reproduced|copied|droits|rechte|derechos"
PHRASES = "|".join(
    [
        r"\blicen[cs]ed\s+(\S+\s+){0,3}(under|by|from)\s",
        r"\b(released|distributed|published|available|offered|provided|covered|governed|subject)\s+(under|by|to)\s+(\S+\s+){0,9}\S*licen[cs]e",
        r"\b(terms|conditions)\s+of\s+(\S+\s+){0,9}\S*licen[cs]e",
        r"\b(public|end[ -]user|software|source|community)\s+licen[cs]e\b|\blicen[cs]e\s+agreement|\blicense-identifier",
        r"\bcopyright\s*(\(c\)|©|[12][0-9]{3})",
        r"\bpermission\s+(\S+\s+){0,20}granted|\bgrants?\s+(\S+\s+){0,9}(licen[cs]e|permission|rights)\b",
        r"\brights\s+(\S+\s+)?reserved",
        r"\bnot\s+be\s+(\S+\s+){0,4}(reproduced|copied|redistributed)",
        r"\bredistributions?\s+(\S+\s+){0,9}(permitted|allowed|prohibited|forbidden)|\bwithout\s+(\S+\s+){0,2}warrant(y|ies)\b",
        r"\bsous\s+(\S+\s+)?licence|\bdroits\s+réservés|\brechte\s+vorbehalten|\bunter\s+(\S+\s+){0,4}\S*lizenz|\blizenziert\s+unter",
        r"\bbajo\s+(\S+\s+)?licencia|\bderechos\s+reservados",
    ]
)


def words_of(sentence: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", sentence.lower())


def grams_of(words: list[str]) -> list[str]:
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


class LicenceModel:
    """Weights per word or word pair and family, and the temperature that calibrates the probabilities."""

    def __init__(self, ordinary: list[str], rounds: int = 400, seed: int = 5):
        random = np.random.default_rng(seed)
        self.families = [ORDINARY, *NOTICES]
        common = Counter(w for s in ordinary for w in set(words_of(s)))
        rows = [(words_of(s), 0) for s in ordinary]
        for label, notices in enumerate(NOTICES.values(), 1):
            for notice in map(words_of, notices):
                rows += [([w for w in notice if random.random() < 0.9], label) for _ in range(20)] + [(notice, label)]
        random.shuffle(rows := np.array([(" ".join(w), y) for w, y in rows], object))
        names = sorted({g for notices in NOTICES.values() for s in notices for g in grams_of(words_of(s))})
        self.grams = {g: i for i, g in enumerate(names)}
        x = np.zeros((len(rows), len(self.grams)))
        for i, (text, _) in enumerate(rows):
            x[i, [self.grams[g] for g in grams_of(text.split()) if g in self.grams]] = 1
        y = np.eye(len(self.families))[rows[:, 1].astype(int)]
        fit = len(rows) * 4 // 5
        self.weights, self.bias = np.zeros((len(self.grams), len(self.families))), np.zeros(len(self.families))
        for _ in range(rounds):
            wrong = _softmax(x[:fit] @ self.weights + self.bias) - y[:fit]
            self.weights -= 2.0 * (x[:fit].T @ wrong / fit + 1e-4 * self.weights)
            self.bias -= 2.0 * wrong.mean(0)
        logits = x[fit:] @ self.weights + self.bias
        loss = lambda t: -np.log((_softmax(logits / t) * y[fit:]).sum(1) + 1e-12).mean()
        self.temperature = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss)
        self.cues = self._cues(common)

    @staticmethod
    def _cues(common: Counter) -> list[str]:
        """Of each notice its rarest words, so many that no sentence can share enough words without one of them.

        Of words that are equally rare, those that are cues already come first.
        """
        cues: set[str] = set()
        for notice in sorted((set(words_of(n)) for notices in NOTICES.values() for n in notices), key=len):
            rarest = sorted(notice, key=lambda w: (common[w], w not in cues, -len(w), w))
            cues.update(rarest[: int(len(rarest) * (1 - LEAST_SHARED)) + 1])
        return sorted(cues)


def any_of(words: list[str]) -> str:
    """A pattern for any of the words that looks at their common beginnings once."""
    ends = {w[0]: [v[1:] for v in words if v[:1] == w[0]] for w in words if w}
    if not ends:
        return ""
    return f"(?:{'|'.join(c + any_of(rest) for c, rest in sorted(ends.items()))}){'?' if '' in words else ''}"


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


SENTENCE_END = r"(?<=[.!?])\s+(?=\p{Lu})"
# An empty line ends a paragraph; so does a line's end, unless the sentence goes on in the next line.
PARAGRAPH_END = r"\s*\n\s*\n\s*|(?<=[^\p{L}\p{N}\s,;()\x22'/-])[^\S\n]*\n\s*(?=[^\p{Ll}\s])"


def _split(text_col: str, at: str):
    return F.split(F.coalesce(F.col(text_col), F.lit("")), at)


def learn_notices(docs: DataFrame, ordinary: int = 2000, text_col: str = "text") -> LicenceModel:
    """Train on the notices and on up to ``ordinary`` sentences of the corpus that name no licence."""
    plain = (
        docs.select(F.explode(_split(text_col, rf"\n+|{SENTENCE_END}")).alias("s"))
        .where("s <> '' AND length(s) < 500 AND NOT lower(s) RLIKE 'licen[cs]|copyright|rights|spdx'")
        .limit(ordinary)
    )
    return LicenceModel(sorted(r[0] for r in plain.collect()))


def find_licences(
    docs: DataFrame, model: LicenceModel, likely: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``paragraph_no``, ``level``, ``sentence_no``, ``family``, ``probability``, ``shared`` and ``sentence``.

    ``sentence`` is the whole paragraph (level 0), one of its sentences (1) or
    one of its lines (2), and ``sentence_no`` its number there; all numbers start
    from 0.  ``shared`` is the largest share of a notice's words that it has.
    """
    spark = docs.sparkSession

    def table(rows: list[dict], kind: str) -> DataFrame:
        return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{kind}>>")))

    weights = [{"gram": g, "w": (model.weights[i] / model.temperature).round(6).tolist()} for g, i in model.grams.items()]
    notices = [
        {"of": family, "notice": sorted(set(words_of(n)))} for family, texts in NOTICES.items() for n in texts
    ]
    cue = rf"[^a-z0-9](?:{any_of(model.cues)}(?![a-z0-9])|{BEGINNINGS})"
    has_cue = lambda text: F.concat(F.lit(" "), F.lower(text)).rlike(cue)
    paragraphs = (
        docs.select(F.col(id_col).alias("doc_id"), F.posexplode(_split(text_col, PARAGRAPH_END)).alias("paragraph_no", "paragraph"))
        .where(has_cue("paragraph"))
        .withColumn("row", F.monotonically_increasing_id())  # ids may repeat
    )
    words = lambda s: F.filter(F.split(F.lower(s), "[^a-z0-9]+"), lambda w: w != "")
    level = lambda n, parts: F.transform(parts, lambda s, i: F.struct(
        F.lit(n).alias("level"), i.alias("sentence_no"), s.alias("sentence"), words(s).alias("words")
    ))
    parts = lambda at: F.when(F.col("paragraph").rlike(at), _split("paragraph", at)).otherwise(F.array().cast("array<string>"))
    passages = (
        paragraphs.select("row", "doc_id", "paragraph_no", F.inline(F.concat(
            level(0, F.array("paragraph")), level(1, parts(SENTENCE_END)), level(2, parts(r"\n+"))
        )), F.col("paragraph").rlike(SENTENCE_END).alias("several"))
        .withColumn("speaks", (F.col("level") == 0) & F.lower("sentence").rlike(PHRASES))
        .where(F.col("speaks") | has_cue("sentence"))
    )
    common = lambda n: F.size(F.array_intersect("words", n["notice"]))
    known = F.from_json(F.lit(json.dumps(notices)), "array<struct<of string, notice array<string>>>")
    whole = F.when((F.col("level") == 0) & F.col("several"), LEAST_OWN * F.size(F.array_distinct("words"))).otherwise(0)
    matched = (
        passages.withColumn("least", whole)
        .withColumn("near", F.transform(known, lambda n: F.struct(
            (common(n) / F.size(n["notice"])).alias("shared"), n["of"].alias("of"), F.size(n["notice"]).alias("size")
        )))
        .withColumn("near", F.filter("near", lambda n: (n["shared"] >= LEAST_SHARED) & (n["shared"] * n["size"] >= F.col("least"))))
        .where((F.size("near") > 0) | F.col("speaks"))
    )
    pairs = F.when(F.size("words") > 1, F.zip_with(
        F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b)
    )).otherwise(F.array().cast("array<string>"))
    count = len(model.families)
    sums = [F.coalesce(F.sum(F.col("w")[k]), F.lit(0.0)) + float(model.bias[k] / model.temperature) for k in range(count)]
    place = ["row", "level", "sentence_no"]
    kept = ["doc_id", "paragraph_no", "sentence", "near", "speaks"]
    scored = (
        matched.withColumn("gram", F.explode_outer(F.array_distinct(F.concat("words", pairs))))
        .join(F.broadcast(table(weights, "gram string, w array<double>")), "gram", "left")
        .groupBy(*place, *kept)
        .agg(F.array(*sums).alias("logits"))
    )
    families = F.array(*map(F.lit, model.families))
    total = F.aggregate("logits", F.lit(0.0), lambda a, z: a + F.exp(z - F.array_max("logits")))
    best = families[(F.array_position("logits", F.array_max("logits")) - 1).cast("int")]
    agrees = F.exists("near", lambda n: n["of"] == F.col("best"))
    same = Window.partitionBy("row")
    named = scored.withColumns({"best": best, "probability": 1 / total}).withColumn(
        "family", F.when((F.col("probability") >= likely) & agrees, F.col("best"))
    )
    return (
        named.withColumn("widest", F.min("level").over(Window.partitionBy("row", "family")))
        .withColumn("recognised", F.count("family").over(same))
        .withColumn("first", F.row_number().over(same.orderBy("level", "sentence_no")))
        .where("family IS NOT NULL AND level = widest OR recognised = 0 AND first = 1")
        .select(
            "doc_id",
            "paragraph_no",
            "level",
            "sentence_no",
            F.coalesce("family", F.lit(UNKNOWN)).alias("family"),
            "probability",
            F.coalesce(F.array_max("near")["shared"], F.lit(0.0)).alias("shared"),
            "sentence",
        )
    )
