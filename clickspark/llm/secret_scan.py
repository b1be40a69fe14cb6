"""Secrets in texts, told apart from copied examples by who else has them.

Patterns propose candidates. Each candidate value is then counted over the whole
corpus: a value that several owners publish is an example from some manual, a
random-looking one that only one or two owners have is likely a live credential.
What is assigned to a password or key may be short, as people choose it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.llm.tables import packed, same_row, stored, text_hash

#: Kinds in the order in which spans with one start are listed.
PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
    "opaque": r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{32})(?=[a-zA-Z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]+",
}
#: Reported only where counting shows a live credential, since the pattern alone proves little.
NEEDS_COUNT = "opaque"
LEAST_ASSIGNED = 6
#: A value with so many owners, or in so many repositories, is a copied example.
COPIED_OWNERS, COPIED_REPOSITORIES = 3, 100
#: A live credential has at least so many characters, and so many different ones,
LIVE_LENGTH, LIVE_VARIETY = 16, 8
#: or it is assigned and has letters with digits, or a capital after a small letter, which ordinary words lack.
CHOSEN = r"[A-Za-z].*[0-9]|[0-9].*[A-Za-z]|[a-z].*[A-Z]"

MATCH = "struct<rank:int,number:int,gap:int,length:int,value:string>"


def _matches(text: Column, kind: str, rank: int) -> Column:
    """Matches of a kind from left to right, each with its length and that of the gap before it, in code points.

    What lies between matches comes from splitting by the same pattern. Only texts with a match are taken apart.
    """
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def pair(match: Column, gap: Column) -> Column:
        value = F.regexp_extract(match, pattern, 2) if kind == "assign" else match
        return F.struct(F.char_length(gap).alias("gap"), F.char_length(match).alias("length"), value.alias("value"))
    # The text after the last match has no match beside it.
    pairs = F.filter(F.zip_with(found, F.split(text, pattern), pair), lambda p: p["value"].isNotNull())
    listed = F.transform(pairs, lambda p, i: F.struct(F.lit(rank).alias("rank"), i.alias("number"), p["gap"].alias("gap"),
                                                      p["length"].alias("length"), p["value"].alias("value")))
    return F.when(text.rlike(pattern), listed).otherwise(F.array().cast(f"array<{MATCH}>"))


def candidates(found: DataFrame) -> DataFrame:
    """One row per match in the arrays ``matches``, with its ``span``; places are running sums of gaps and lengths."""
    each = found.select("row_number", "owner", "repository", F.explode("matches").alias("match"))
    upto = Window.partitionBy("row_number", "match.rank").orderBy("match.number").rowsBetween(Window.unboundedPreceding, 0)
    end, kinds = F.sum(F.col("match.gap") + F.col("match.length")).over(upto), F.array(*map(F.lit, PATTERNS))
    each = each.withColumn("end", end)
    span = F.struct((F.col("end") - F.col("match.length")).alias("start"), "match.rank", "end", F.get(kinds, "match.rank").alias("kind"), "match.value")
    return (each.select("row_number", "owner", "repository", span.alias("span"), F.xxhash64("match.value").alias("secret"))
            .where((F.col("span.kind") != "assign") | (F.char_length("span.value") >= LEAST_ASSIGNED)))


def ownership(found: DataFrame) -> DataFrame:
    """Owners and repositories of each value in (secret, owner, repository); a null is one owner or repository."""
    repositories = found.groupBy("secret", "owner", "repository").agg(F.count("*"))
    owners = repositories.groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str | None = None) -> DataFrame:
    """Secrets of every text, with how widely each is copied.

    Returns one row per input row: ``row_doc``, ``row_text`` (hash of the text) and
    ``spans``, an array of start, end (code points, end exclusive), kind, value,
    owners, repositories and status: ``copied`` (several owners or very many repositories have it), ``live``
    (few have it and it looks random or chosen as a password) or ``weak``. Without ``repository_col`` a document counts as a repository,
    and only owners tell copies: an owner may well repeat a live credential in many documents. Null and empty texts have no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = stored(docs.select(
        F.monotonically_increasing_id().alias("row_number"), F.col(id_col).alias("row_doc"), text_hash(F.col(text_col)).alias("row_text"),
        F.col(owner_col).alias("owner"), F.col(repository_col or id_col).alias("repository"),
        F.concat(*[_matches(text, kind, rank) for rank, kind in enumerate(PATTERNS)]).alias("matches")), "secret-candidates")
    each = candidates(found)
    counted = each.select("row_number", "span", "secret").join(ownership(each), "secret")
    value = F.col("span.value")
    random = (F.char_length(value) >= LIVE_LENGTH) & (F.size(F.array_distinct(F.split(value, ""))) >= LIVE_VARIETY)
    chosen = (F.col("span.kind") == "assign") & value.rlike(CHOSEN)
    copied = (F.col("owners") >= COPIED_OWNERS) | (F.col("repositories") >= COPIED_REPOSITORIES if repository_col else F.lit(False))
    status = F.when(copied, "copied").when(random | chosen, "live").otherwise("weak")
    judged = (counted.select("row_number", "span", "owners", "repositories", status.alias("status"))
              .where((F.col("span.kind") != NEEDS_COUNT) | (F.col("status") == "live")))
    spans = judged.groupBy("row_number").agg(F.sort_array(F.collect_list(F.struct(
        "span.start", "span.rank", "span.end", "span.kind", "span.value", "owners", "repositories", "status"))).alias("spans"))
    none = F.array().cast(dict(spans.dtypes)["spans"])
    return found.join(spans, "row_number", "left").select("row_doc", "row_text", F.coalesce("spans", none).alias("spans"))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Overwrite live credentials with as many asterisks; copied examples, other rows and columns stay as they are."""
    live = F.filter("spans", lambda s: s["status"] == "live")
    found = (find_secrets(docs, id_col, text_col, **options).where(F.size(live) > 0)
             .select("row_doc", "row_text", F.array_distinct(F.transform(live, lambda s: s["value"])).alias("values"))
             .dropDuplicates(["row_doc", "row_text"]))
    longest_first = F.reverse(F.array_sort(F.transform("values", lambda v: F.struct(F.char_length(v), v.alias("value")))))
    text = F.aggregate(longest_first, F.col(f"row.`{text_col}`"),
                       lambda done, v: F.replace(done, v["value"], F.repeat(F.lit("*"), F.char_length(v["value"]))))
    rows = packed(docs, id_col, text_col)
    masked = rows.join(found, same_row(rows, found), "left").withColumn("masked", F.when(F.col("values").isNull(), F.col(f"row.`{text_col}`")).otherwise(text))
    return masked.select(*[F.col("masked").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])
