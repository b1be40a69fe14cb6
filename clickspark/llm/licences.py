"""Licence notices in texts, by a logistic regression on word n-grams.

The classifier learns licence families from short notices and licence texts, and an
ordinary class from lines of the corpus. It reads every line: the words and pairs that
notices have, and the number of all others. A line counts as a notice only if its
probability is above what ordinary lines reach and if it resembles a template of the
predicted family or is a passage of a licence text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.llm.tables import same_row, stored, text_hash

#: Licence families with the names under which notices mention them.
NAMES = {
    "MIT": ["MIT License", "MIT licence", "terms of the MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache License 2.0"],
    "GPL": ["GNU General Public License, version 3", "GNU GPL v3", "GNU General Public License version 2", "GPL-3.0"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL v3", "LGPL-2.1"],
    "BSD": ["BSD 3-Clause License", "BSD 2-Clause License", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "CC-BY": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike 4.0 License", "CC BY-SA 4.0"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial 4.0 License", "CC BY-NC 4.0"],
    "CC0": ["Creative Commons Zero public domain dedication", "CC0 1.0 Universal"],
    "proprietary": ["proprietary license, all rights reserved", "commercial license agreement, all rights reserved"],
    "ISC": ["ISC License", "terms of the ISC License"],
}
#: Short names; a notice that resembles a template with one must have the name itself.
SHORT_NAMES = {
    "MIT": ["MIT"], "Apache-2.0": ["Apache 2.0", "Apache-2.0"], "GPL": ["GPL", "GPLv2", "GPLv3", "GPL-2.0"], "LGPL": ["LGPL", "LGPLv3", "LGPL-3.0"],
    "BSD": ["BSD", "BSD-2-Clause", "BSD-3-Clause"], "MPL-2.0": ["MPL", "MPL-2.0"], "CC-BY": ["CC-BY", "CC-BY-4.0"],
    "CC-BY-SA": ["CC-BY-SA", "CC-BY-SA-4.0"], "CC-BY-NC": ["CC-BY-NC", "CC-BY-NC-4.0"], "CC0": ["CC0", "CC0-1.0"], "ISC": ["ISC"],
}
#: Texts of licences that are usually copied whole instead of being named.
BODIES = {
    "MIT": '''Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
        use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
        the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
        shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
        ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
        AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
        WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.''',
    "BSD": '''Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
        and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither
        the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
        AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
        A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
        INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
        SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
        CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
        EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.''',
    "ISC": '''Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND
        THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
        FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
        WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
        ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.''',
}
FRAMES = ["Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "This work is licensed under the {}.",
          "This file is distributed under the {}; see LICENSE.", "SPDX-License-Identifier: {}"]
#: Lines with one of these may be notices of any licence, so they are no examples of ordinary text.
CUES = ("licen", "gpl", "bsd", "mpl", "cc by", "cc-by", "cc0", "creative commons", "rights reserved", "copyright", "public domain")
ORDINARY = "none"
#: All ordinary lines together weigh as much as so many in training, and one in so many may pass for a notice.
ORDINARY_WEIGHT = 4000
#: Bounds of the least probability of a notice.
LEAST, MOST = 0.5, 0.9
#: Share of a template's words that a notice must have.
RESEMBLANCE = 0.6
#: Share of a line's words and pairs that a licence text must have, and the least words of such a line.
PASSAGE, PASSAGE_WORDS = 0.8, 5
#: Licence texts are learned in pieces of so many words, as they are wrapped into lines, from every few words on.
PIECE_WORDS, PIECE_STEP = 12, 4


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|\.(?=\s|$)"), "")


def ngrams(parts: Column) -> Column:
    """Single words and pairs of neighbours. The outer array has ``parts`` worked out once, not for every use."""
    def both(own: Column) -> Column:
        return F.concat(own, F.zip_with(own, F.slice(own, 2, F.greatest(F.size(own), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b)))
    return F.transform(F.array(parts), both)[0]


def has_cue(line: Column) -> Column:
    def any_cue(folded: Column) -> Column:
        return reduce(lambda a, b: a | b, [F.contains(folded, F.lit(cue)) for cue in CUES])
    return F.transform(F.array(F.lower(line)), any_cue)[0]


def templates(spark: SparkSession) -> DataFrame:
    """Short notices as (family, line, name); ``name`` is what a notice must have, if anything."""
    rows = [(family, frame.format(name), name if table is SHORT_NAMES else "")
            for table in (NAMES, SHORT_NAMES) for family, names in table.items() for name in names for frame in FRAMES]
    return spark.createDataFrame(rows, "family string, line string, name string")


def template_words(spark: SparkSession) -> DataFrame:
    return templates(spark).select("family", words(F.col("line")).alias("template"), words(F.col("name")).alias("name"))


def resembles(template: Column, name: Column) -> Column:
    """Whether a line, given by its ``known`` words, is like a template and has its name."""
    shared = F.size(F.array_intersect("known", template)) / F.size(F.array_distinct(template))
    return (shared >= RESEMBLANCE) & (F.size(F.array_except(name, F.col("known"))) == 0)


def pieces(spark: SparkSession) -> DataFrame:
    """Licence texts, whole and in pieces, as (family, line)."""
    rows = []
    for family, body in BODIES.items():
        parts = body.split()
        rows += [(family, " ".join(parts))] + [(family, " ".join(parts[i:i + PIECE_WORDS])) for i in range(0, len(parts) - PIECE_STEP, PIECE_STEP)]
    return spark.createDataFrame(rows, "family string, line string")


def body_grams(spark: SparkSession) -> dict[str, Column]:
    """Words and pairs of each licence text, as literals, so that they are not worked out for every line."""
    bodies = spark.createDataFrame(list(BODIES.items()), "family string, body string")
    rows = bodies.select("family", F.array_distinct(ngrams(words(F.col("body")))).alias("grams")).collect()  # one row per licence text
    return {r.family: F.array(*map(F.lit, r.grams)) for r in rows}


def notice_grams(spark: SparkSession) -> list[str]:
    """Words and pairs of all templates and licence texts, a fixed set."""
    lines = templates(spark).select("line").unionByName(pieces(spark).select("line"))
    return sorted(r.gram for r in lines.select(F.explode(ngrams(words(F.col("line")))).alias("gram")).distinct().collect())


def with_known(lines: DataFrame) -> DataFrame:
    """Adds the number of words (``words``), that of different words and pairs (``grams``), and those that notices have (``known``)."""
    in_notices = notice_grams(lines.sparkSession)
    return (lines.withColumn("parts", words(F.col("line"))).withColumn("own", F.array_distinct(ngrams(F.col("parts"))))
            .select(*lines.columns, F.size("parts").alias("words"), F.size("own").alias("grams"),
                    F.filter("own", lambda gram: gram.isin(in_notices)).alias("known")))


def passages(body_grams: dict[str, Column]) -> Column:
    """Families whose licence texts have the line, given by its ``known`` words and pairs; those that have most of it."""
    shares = F.array(*[F.struct((F.size(F.array_intersect("known", own)) / F.col("grams")).alias("share"), F.lit(family).alias("family"))
                       for family, own in body_grams.items()])

    def best(found: Column) -> Column:
        most = F.array_max(found)["share"]
        return F.transform(F.filter(found, lambda x: (x["share"] >= PASSAGE) & (x["share"] == most)), lambda x: x["family"])
    # No licence text has more of a line than all notices together, so most lines need no comparison.
    possible = (F.col("words") >= PASSAGE_WORDS) & (F.size("known") / F.col("grams") >= PASSAGE)
    return F.when(possible, F.transform(F.array(shares), best)[0]).otherwise(F.array().cast("array<string>"))


def paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines with words, as (row_doc, row_text, at, line)."""
    return docs.select(F.col(id_col).alias("row_doc"), text_hash(F.col(text_col)).alias("row_text"),
                       F.posexplode(F.split(text_col, r"[\r\n]+")).alias("at", "line")).where(F.trim("line") != "")


def is_ordinary(spark: SparkSession) -> Column:
    """Whether a line neither holds a cue nor is like a notice or licence text."""
    rows = template_words(spark).where(F.size("name") > 0).collect()  # a fixed table of some 150 rows
    short = F.array(*[F.struct(F.lit(r.template).alias("template"), F.lit(r.name).alias("name")) for r in rows])
    # A notice has all words of a name, so only lines with a first word are compared with the templates.
    named = F.exists("known", lambda gram: gram.isin(sorted({r.name[0] for r in rows})))
    like_notice = F.when(named, F.exists(short, lambda x: resembles(x["template"], x["name"]))).otherwise(False)
    return ~has_cue(F.col("line")) & (F.size(passages(body_grams(spark))) == 0) & ~like_notice


def examples(lines: DataFrame, count: int) -> DataFrame:
    """The templates, the licence texts and all ``count`` lines, with the ``family`` to learn; null for lines that may be notices."""
    spark = lines.sparkSession
    notices = templates(spark).drop("name").unionByName(pieces(spark)).withColumn("weight", F.lit(1.0))
    rows = notices.unionByName(lines.withColumn("weight", F.lit(min(1.0, ORDINARY_WEIGHT / max(1, count)))), allowMissingColumns=True)
    return with_known(rows).withColumn("family", F.coalesce("family", F.when(is_ordinary(spark), ORDINARY)))


def _vectors(rows: DataFrame) -> DataFrame:
    """Adds ``vector``: which words and pairs of notices a line has, and how many others."""
    counts = CountVectorizerModel.from_vocabulary(notice_grams(rows.sparkSession), inputCol="known", outputCol="has").setBinary(True)
    return VectorAssembler(inputCols=["has", "others"], outputCol="vector").transform(
        counts.transform(rows).withColumn("others", F.col("grams") - F.size("known"))).drop("has", "others")


def fit(rows: DataFrame) -> LogisticRegressionModel:
    """Train on all rows that have a ``family``."""
    known = F.array_position(F.array(*map(F.lit, [ORDINARY, *NAMES])), F.col("family")) - 1
    labelled = rows.where(F.col("family").isNotNull()).select(known.cast("double").alias("label"), "weight", "vector")
    return LogisticRegression(featuresCol="vector", labelCol="label", weightCol="weight", family="multinomial", regParam=0.001, maxIter=40).fit(labelled)


def least_probability(judged: DataFrame, count: int) -> float:
    """What all but one in ``ORDINARY_WEIGHT`` ordinary lines stay below, from the likeliest notices (``notice``) of ``count`` lines."""
    ordinary = judged.where(F.col("family") == ORDINARY)
    reached = ordinary.orderBy(F.desc("notice")).offset(count // ORDINARY_WEIGHT).select("notice").first()
    return min(MOST, reached.notice) if reached else LEAST


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence families that every text names.

    Returns one row per input row: ``row_doc``, ``row_text`` (hash of the text),
    ``licences`` (sorted families of confirmed notices), ``notices`` (their number) and
    ``unknown`` (lines that look like a notice but match no template). A passage that
    several licence texts share is a notice that names no family. Null and empty texts
    have none.
    """
    lines = paragraphs(docs, id_col, text_col)
    count = lines.count()
    read = stored(_vectors(examples(lines, count)).drop("line"), "line-words")
    probability = vector_to_array("probability")
    judged = stored(fit(read).transform(read.where(F.col("at").isNotNull())).withColumn("notice", 1 - probability[0])
                    .where(F.col("notice") >= LEAST).withColumn("probability", probability).drop("vector", "rawPrediction", "prediction"), "likely-notices")
    likeliest = F.slice("probability", 2, len(NAMES))
    judged = judged.where(F.col("notice") >= least_probability(judged, count)).withColumn(
        "family", F.element_at(F.array(*map(F.lit, NAMES)), F.array_position(likeliest, F.array_max(likeliest)).cast("int")))
    notices = (judged.withColumn("passage", passages(body_grams(docs.sparkSession)))
               .join(F.broadcast(template_words(docs.sparkSession)), "family")  # a fixed table of some 330 rows
               .groupBy("row_doc", "row_text", "at", "family", "passage")
               .agg(F.max(resembles(F.col("template"), F.col("name"))).alias("resembles")))
    confirmed = F.col("resembles") | (F.size("passage") > 0)
    named = F.when(F.col("resembles"), F.col("family")).when(F.size("passage") == 1, F.get("passage", F.lit(0)))
    found = notices.groupBy("row_doc", "row_text").agg(
        F.array_sort(F.collect_set(named)).alias("licences"), F.count_if(confirmed).alias("notices"),
        F.count_if(~confirmed).alias("unknown"))
    rows = docs.select(F.col(id_col).alias("row_doc"), text_hash(F.col(text_col)).alias("row_text"))
    return rows.join(found, same_row(rows, found), "left").select(
        rows.row_doc, rows.row_text, F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("notices", F.lit(0)).alias("notices"), F.coalesce("unknown", F.lit(0)).alias("unknown"))
