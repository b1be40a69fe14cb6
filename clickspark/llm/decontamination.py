"""Finding benchmark passages in training texts by windows of words.

The windows of all benchmark items become a hash set that travels with the query
as a constant. A document's own windows are tested against it in place; the few
that pass are then compared word by word. To test all of them by looking at few,
the set also holds the short runs of words (probes) inside every window: a document
that contains a window of 10 words has one of its 4-word probes at a place divisible
by 7, so only windows around such a find are hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.llm.tables import broadcast_if_small, packed, same_row, stored, text_hash

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW, PROBE = 10, 4
#: Bits of the hash set for each window, and at most. A fuller set lets more windows through to the exact comparison.
BITS_PER_WINDOW, MOST_BITS = 128, 2**27
FOUND = "array<struct<first:int,length:int,text:string>>"


def words(text: Column) -> Column:
    """Lower-case words (A-Z only are folded): runs of ASCII letters, digits and all other characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: ``text`` (words joined by spaces), ``length``, ``words`` and ``item_ids`` as strings.

    An item of fewer words than ``window`` is one shorter window; one without words has none.
    """
    parts = items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(window))
    cut = parts.select("item", "words", length.alias("length"),
                       F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("first"))
    cut = cut.select("item", "length", F.slice("words", F.col("first"), F.col("length")).alias("words"))
    return (cut.groupBy(F.array_join("words", " ").alias("text"), "length", "words")
            .agg(F.collect_set("item").alias("item_ids")))


def _hash_set(windows: DataFrame, count: int) -> tuple[Column, int]:
    """Hashes of the windows and of their probes as a constant bitmap of 64-bit words, and its size in bits."""
    bits = min(MOST_BITS, max(64, 1 << (count * BITS_PER_WINDOW - 1).bit_length()))
    probes = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("length") - PROBE + 1)), lambda i: F.slice("words", i, PROBE))
    place = F.xxhash64("run").bitwiseAND(F.lit(bits - 1).cast("long"))
    filled = (windows.select(F.explode(F.array_append(probes, F.col("words"))).alias("run"))
              .select(F.shiftrightunsigned(place, 6).alias("at"), place.bitwiseAND(F.lit(63).cast("long")).alias("bit"))
              .groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, cast(bit as int))")).alias("word")))
    words = [0] * (bits // 64)
    places, values = filled.agg(F.collect_list("at"), F.collect_list("word")).first()  # at most MOST_BITS / 64 numbers
    for at, word in zip(places, values, strict=True):
        words[at] = word
    return F.from_json(F.lit(str(words)), "array<long>"), bits


def _candidates(parts: Column, length: int, table: Column, bits: int) -> Column:
    """Windows of ``length`` words whose hash is in the set, with their text."""
    def listed(first: Column, size: int) -> Column:
        place = F.xxhash64(F.slice(parts, first, size)).bitwiseAND(F.lit(bits - 1).cast("long"))
        return F.getbit(F.get(table, F.shiftrightunsigned(place, 6).cast("int")),
                        place.bitwiseAND(F.lit(63).cast("long")).cast("int")) == 1
    probe = min(PROBE, length)
    step = length - probe + 1
    last = F.size(parts) - length + 1
    # A window that starts up to ``step - 1`` words before a probe contains it.
    probes = F.filter(F.sequence(F.lit(step), F.size(parts) - probe + 1, F.lit(step)), lambda at: listed(at, probe))
    around = F.flatten(F.transform(probes, lambda at: F.sequence(at - step + 1, F.least(at, last))))
    found = F.transform(F.filter(around, lambda first: listed(first, length)), lambda first: F.struct(
        first.alias("first"), F.lit(length).alias("length"), F.array_join(F.slice(parts, first, length), " ").alias("text")))
    return F.when(last >= 1, found).otherwise(F.array().cast(FOUND))


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """What every document shares with the benchmark items.

    Returns one row per input row: ``row_doc``, ``row_text`` (hash of the text),
    ``n_words``, ``n_hit`` (words inside a shared window), ``spans`` (first word from
    1 and length of each shared window) and ``item_ids`` (of the items whose windows
    occur, as sorted strings). Null texts have no words; items without an id hit
    words but are not named.
    """
    windows = stored(item_windows(items, item_id_col, item_text_col, window), "benchmark-windows")
    lengths = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}  # at most ``window`` rows
    count = sum(lengths.values())
    base = [F.monotonically_increasing_id().alias("row_number"), F.col(id_col).alias("row_doc"),
            text_hash(F.col(text_col)).alias("row_text")]
    if count:
        table, bits = _hash_set(windows, count)
        # The one-element array binds the words to a name, so that they are cut once for each text.
        found = F.transform(F.array(words(F.col(text_col))), lambda parts: F.struct(
            F.size(parts).alias("n_words"),
            F.flatten(F.array(*[_candidates(parts, n, table, bits) for n in sorted(lengths)])).alias("found")))[0]
    else:
        found = F.struct(F.size(words(F.col(text_col))).alias("n_words"), F.array().cast(FOUND).alias("found"))
    scanned = stored(docs.select(*base, found.alias("scan")).select(
        "row_number", "row_doc", "row_text", "scan.n_words", "scan.found"), "scanned-texts")
    candidates = scanned.select("row_number", F.explode("found").alias("at")).select("row_number", "at.*")
    hits = candidates.join(broadcast_if_small(windows.select("text", "item_ids")), "text")
    inside = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["first"] + s["length"] - 1))))
    hits = (hits.groupBy("row_number").agg(F.collect_set(F.struct("first", "length")).alias("spans"),
                                           F.collect_set("item_ids").alias("item_ids"))
            .select("row_number", F.array_sort("spans").alias("spans"), F.size(inside).cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("item_ids"))).alias("item_ids")))
    return (scanned.join(hits, "row_number", "left")
            .select("row_doc", "row_text", F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("spans", F.array().cast("array<struct<first:int,length:int>>")).alias("spans"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Remove documents that contain a benchmark window; all other rows and columns stay as they are."""
    hit = find_contamination(docs, items, id_col, text_col, **options).where("n_hit > 0").select("row_doc", "row_text")
    rows = packed(docs, id_col, text_col)
    return rows.join(hit, same_row(rows, hit), "left_anti").select("row.*")
