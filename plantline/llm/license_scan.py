"""Licence notices in documents, by likeness to known notices.

Lines, and paragraphs of several lines, are lower-cased and cut into words
of letters, digits and dots. Likeness is the Dice coefficient of the sets
of word pairs. A pair of sets can only reach it when their sizes are
close, so a passage is joined to the few notices of a fitting size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short notices by which texts state their licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

# Distinct pairs of neighbouring words; a single word is paired with nothing.
_PAIRS = r"""
transform(array(regexp_extract_all(lower(passage), r'[\p{L}\p{N}]+(?:\.[\p{N}]+)*', 0)), w ->
  array_distinct(CASE WHEN size(w) = 0 THEN cast(array() AS array<string>) WHEN size(w) = 1 THEN w
                 ELSE transform(sequence(1, size(w) - 1), i -> concat(w[i - 1], ' ', w[i])) END))[0]
"""


def scan_licenses(docs: DataFrame, least: float = 0.8, notices: list[tuple[str, str]] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that state a licence: doc_id, passage_no, license, dice.

    One row for each passage that is like a notice by `least` or more, with
    the notice it is most like, the earlier one of equals.
    passage_no counts lines from 0, then paragraphs of more than one line.
    Documents without text or licence have no row; repeated rows count once.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, *n) for i, n in enumerate(notices or NOTICES)], "notice_no int, license string, passage string").withColumn("notice", F.expr(_PAIRS))
    known = known.withColumn("m", F.size("notice")).where("m > 0")
    reach = 2 / least - 1
    known = known.withColumn("n", F.explode(F.sequence(F.ceil(F.col("m") / reach - 1e-9).cast("int"), F.floor(F.col("m") * reach + 1e-9).cast("int"))))
    split = fr"""concat(split({text_col}, r'\n'), filter(split({text_col}, r'\n[ \t\r]*\n'), p -> instr(p, '\n') > 0))"""
    passages = (docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.posexplode(F.expr(split)).alias("passage_no", "passage"))
                .where(F.col("passage").rlike(r"\p{L}")))
    pairs = passages.withColumn("pairs", F.expr(_PAIRS)).withColumn("size", F.size("pairs"))
    dice = 2 * F.size(F.array_intersect("pairs", "notice")) / (F.col("size") + F.col("m"))
    hits = (pairs.join(F.broadcast(known.select("notice_no", "license", "notice", "m", "n")), F.col("size") == F.col("n"))
            .withColumn("dice", dice).where(F.col("dice") >= least))
    best = hits.groupBy("doc_id", "passage_no", F.xxhash64("passage").alias("key")).agg(F.max(F.struct("dice", F.struct(
        (-F.col("notice_no")).alias("notice_no"), "license").alias("of"))).alias("best"))
    return best.select("doc_id", "passage_no", F.col("best.of.license").alias("license"), F.col("best.dice").alias("dice"))
