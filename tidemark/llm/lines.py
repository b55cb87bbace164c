"""Lines that repeat across a corpus, exactly or with a few edits.

A line with at most ``edits`` changes keeps at least one of ``edits + 1`` segments.  The
segments of every line are indexed together with the line's length; a line of the same
or a slightly greater length probes the index with its own substrings at the places to
which the edits can have moved a segment.  Lines that meet there are compared by their edit
distance, worked out only up to the bound.  All of it is built from Spark's own functions.

Longer lines may differ by more edits: one for every EDIT_CHARS characters of the shorter
line, at least one and at most MOST_EDITS, since the places to probe grow faster than the edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.sources.staging import staged

#: Letters whose counts tell most pairs apart before their distance is worked out.
TELLING = "etaoinsr"
EDIT_CHARS, MOST_EDITS = 20, 3


def allowed_edits(length: Column) -> Column:
    """How many edits a line of this length may be away from a longer one."""
    return F.greatest(F.lit(1), F.least(F.lit(MOST_EDITS), F.floor(length / EDIT_CHARS))).cast("int")


def probes(edits: int | None) -> list[tuple[int, int, int, int]]:
    """Where to look for a line's segments: (edits, longer, segment, shift).

    A line meets indexed lines that are ``longer`` characters shorter; edits before and after
    a segment bound how far it has shifted.
    """
    bounds = range(1, MOST_EDITS + 1) if edits is None else [edits]
    return [(n, longer, i, shift) for n in bounds for longer in range(n + 1) for i in range(n + 1)
            for shift in range(max(-i, longer - (n - i)), min(i, longer + n - i) + 1)]


def segment_keys(lines: DataFrame, edits: int | None) -> DataFrame:
    """(key, h) of the lines (h, line): hashes of length, segment number and substring by which near-equal lines meet.

    The lowest bit of ``h`` tells whether the line is indexed under the key (1) or asks for it (0).
    """
    table = F.array(*(F.struct(*(F.lit(x).alias(c) for c, x in zip(("n", "longer", "i", "shift"), p))) for p in probes(edits)))
    # One row per place keeps the expressions short, which is several times as fast as an array of all keys.
    at = lines.select("h", "line", F.length("line").alias("length"), F.explode(table).alias("p")).select("h", "line", "length", "p.*")
    if edits is None:
        at = at.where(allowed_edits(F.col("length") - F.col("longer")) == F.col("n"))
    short = F.col("length") - F.col("longer")
    size = F.floor(short / (F.col("n") + 1)).cast("int")
    take = F.when(F.col("i") < F.col("n"), size).otherwise(short - size * F.col("n"))
    start = size * F.col("i") + 1 + F.col("shift")
    ascii_only = F.octet_length("line") == F.col("length")
    part = F.when(ascii_only, F.substring(F.col("line").cast("binary"), start, take)).otherwise(F.substring("line", start, take).cast("binary"))
    indexed = F.when((F.col("longer") == 0) & (F.col("shift") == 0), 1).otherwise(0)
    # 48 bits of the key do: what meets by chance is compared and found apart.
    return at.select(F.shiftrightunsigned(F.xxhash64(short, "i", part), 16).alias("key"), F.col("h").bitwiseOR(indexed.cast("bigint")).alias("h"))


def _lines(docs: DataFrame, doc_id: str, text: str, least_chars: int) -> DataFrame:
    """All lines: the document's id and hash, place, and the trimmed line (null if too short to be judged)."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("doc"), F.split(text, "\n").alias("lines"))
    line = F.trim("line")
    return (source.select("doc_id", "doc", F.posexplode("lines").alias("pos", "line"))
            .select("doc_id", "doc", "pos", F.when(F.length(line) >= least_chars, line).alias("line"))
            .withColumn("h", F.when(F.col("line").isNotNull(), F.xxhash64("line", F.length("line")).bitwiseAND(-2))))


def _near_lines(lines: DataFrame, first: DataFrame, edits: int | None, grouped: bool) -> DataFrame:
    """Hashes of the lines that have an earlier line within ``edits`` edits (None: as many as its length allows), where ``grouped`` not in a copy of the same document."""
    judged = lines.where("line IS NOT NULL")
    keys = segment_keys(judged.select("h", "line"), edits).repartition("key")
    own, indexed = F.col("h").bitwiseAND(-2), F.col("h").bitwiseAND(1)
    shared = keys.groupBy("key").agg(F.min(own).alias("a"), F.max(own).alias("b"), F.max(indexed).alias("any")).where("a < b AND any = 1").select("key")
    met = staged(keys.join(shared, "key").distinct().select("key", own.alias("h"), (indexed == 1).alias("indexed")))
    texts = (judged.join(met.select("h").distinct(), "h", "left_semi").groupBy("h").agg(F.first("line").alias("line")))
    counts = F.array(*(F.length("line") - F.length(F.replace("line", F.lit(c), F.lit(""))) for c in TELLING))
    known = staged(texts.join(first, "h").select("h", "first", F.length("line").alias("length"), counts.alias("counts"), "line"))
    rows = met.join(known, "h")
    short, long = (rows.select("key", "indexed", *(F.col(c).alias(f"{c}_{x}") for c in ("h", "first", "length", "counts", "line"))) for x in ("s", "l"))
    short = short.where("indexed").drop("indexed")
    apart = F.aggregate(F.zip_with("counts_s", "counts_l", lambda a, b: F.abs(a - b)), F.lit(0), lambda n, x: n + x)
    bound = allowed_edits(F.col("length_s")) if edits is None else F.lit(edits)
    near = F.lit(False)
    for n in range(1, MOST_EDITS + 1) if edits is None else [edits]:
        near = F.when(bound == n, F.levenshtein("line_s", "line_l", n) >= 0).otherwise(near)
    near = (F.col("length_l") - F.col("length_s")).between(0, bound) & (apart <= 2 * bound) & near
    same = short["key"] == long["key"]
    if grouped:
        same &= (F.col("first_s.group") != F.col("first_l.group")) | (F.col("first_s.doc") == F.col("first_l.doc"))
    # A line only asks whether an earlier one is near, so no pair becomes a row.
    later_long = long.join(short, same & (F.col("first_s") < F.col("first_l")) & near, "left_semi").select(F.col("h_l").alias("h"))
    later_short = short.join(long, same & (F.col("first_l") < F.col("first_s")) & near, "left_semi").select(F.col("h_s").alias("h"))
    return later_long.union(later_short).distinct()


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int | None = None, least_chars: int = 20,
                        groups: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs``, all columns, with repeated lines taken out of the text, and ``n_lines`` and ``n_dropped``.

    A line goes if an earlier one, by (doc_id, place), is equal or at most ``edits`` edits away
    (by default as many as ``allowed_edits`` gives the shorter line), white space at its ends aside.  Lines under ``least_chars`` characters always stay.  Null ids
    count as last; rows equal in id and text are one document, and each is returned.  A null text
    stays null, with no lines.

    ``groups`` names copies of one another: ``doc``, the xxhash64 of id and text, and ``component_id``,
    the least id among them.  A group stands at its least id, and its documents don't take lines from
    each other: each loses what repeats within itself or from an earlier group, so copies stay copies.
    """
    lines = _lines(docs, doc_id, text, least_chars)
    placed = lines.select("doc_id", "doc", "pos", "h")
    own = [F.col("doc_id").isNull().alias("last"), F.col("doc_id"), F.col("doc"), F.col("pos")]
    if groups is not None:
        placed = placed.join(groups.select("doc", "component_id").distinct(), "doc", "left")
        own = [F.col("component_id").isNull().alias("ungrouped"), F.col("component_id"),
               F.when(F.col("component_id").isNull(), F.col("doc")).otherwise(F.xxhash64("component_id")).alias("group"), *own]
    order = F.struct(*own)
    placed = staged(placed)
    first = staged(placed.where("h IS NOT NULL").groupBy("h").agg(F.min(order).alias("first")))
    near = _near_lines(lines, first, edits, groups is not None).withColumn("near", F.lit(True))
    classes = first.join(near, "h", "left")
    # Lines that are not judged have no hash, and would all meet in one task.
    judged = placed.where("h IS NOT NULL").join(classes, "h", "left")
    elsewhere = F.col("first") != order
    if groups is not None:
        judged = judged.repartition("doc_id", "doc").withColumn("again", F.col("pos") > F.min("pos").over(Window.partitionBy("doc_id", "doc", "h")))
        elsewhere = (F.col("first.group") != order["group"]) | F.col("again")
    judged = (judged.select("doc_id", "doc", "pos", F.coalesce(F.col("near") | elsewhere, F.lit(False)).alias("repeats"))
              .union(placed.where("h IS NULL").select("doc_id", "doc", "pos", F.lit(False))))
    flags = (judged.groupBy("doc_id", "doc").agg(F.sort_array(F.collect_set(F.struct("pos", "repeats"))).alias("flags"))
             .select(F.col("doc_id").alias("_id"), F.col("doc").alias("_doc"), F.col("flags.repeats").alias("_gone")))
    rows = docs.select(F.struct("*").alias("_row"), F.col(doc_id).alias("_own_id"), F.xxhash64(doc_id, text).alias("_own"), F.col(text).alias("_text"))
    joined = rows.join(flags, (F.col("_own") == F.col("_doc")) & F.col("_own_id").eqNullSafe(F.col("_id")), "left")
    n, gone = F.coalesce(F.size("_gone"), F.lit(0)), F.coalesce(F.size(F.filter("_gone", lambda x: x)), F.lit(0))
    left = F.array_join(F.filter(F.split("_text", "\n"), lambda _, i: ~F.get("_gone", i)), "\n")
    new = F.when(gone > 0, left).otherwise(F.col("_text"))
    return joined.select(*(new.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns),
                         n.cast("long").alias("n_lines"), gone.cast("long").alias("n_dropped"))
