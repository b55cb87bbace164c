"""The table key ``(product_id, trade_id)``: choose, skip, or refuse repeats.

Parquet enforces no key, so ingest does.  Among accepted frames that share a
new key, the one with the lowest ``sequence`` wins (nulls last), then the lowest
``frame_id``; a key the table already holds is skipped.  That makes a replayed
micro-batch harmless.  In error mode, as with a plain SQL insert, any repeat
is a failure instead.

The choice is a hash aggregate with ``min_by`` (partial aggregation on the map
side), not a sort per key; key groups are a handful of frames at most, so a hot
product does not skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.schema import KEY, TICK_FIELDS


class DuplicateKeyError(ValueError):
    """An append would repeat a key, as a plain insert into a keyed table would refuse."""


def rank(sequence: Column, frame_id: Column) -> Column:
    """The order in which frames of one key are preferred: lowest sequence (nulls last), then lowest frame_id."""
    return F.struct(sequence.isNull().alias("none"), sequence.alias("sequence"), frame_id.alias("frame_id"))


def choose_per_key(accepted: DataFrame, columns: tuple[str, ...] = TICK_FIELDS + ("frame_id",)) -> DataFrame:
    """One row per key: lowest ``sequence`` (nulls last), then lowest ``frame_id``."""
    payload = F.struct(*[F.col(c) for c in columns if c not in KEY])
    chosen = accepted.groupBy(*KEY).agg(F.min_by(payload, rank(F.col("sequence"), F.col("frame_id"))).alias("_row"))
    return chosen.select(*[F.col(c) if c in KEY else F.col(f"_row.{c}") for c in columns])


def stored_keys(table_rows: DataFrame) -> DataFrame:
    return table_rows.select(*KEY)


def enforce_key_skip(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows to append: one per key found among ``accepted`` but not in ``stored``.

    Columns: the fifteen tick columns (and ``frame_id`` when ``accepted`` has it).
    Running it again on its own output adds nothing.
    """
    cols = TICK_FIELDS + (("frame_id",) if "frame_id" in accepted.columns else ())
    chosen = choose_per_key(accepted, cols)
    return chosen.join(stored_keys(stored), list(KEY), "left_anti")


def duplicate_key_check(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys an append would repeat: in two or more accepted frames, or already stored.

    Columns: ``product_id, trade_id, frames`` (distinct accepted frame_ids with the
    key) and ``stored`` (whether the table holds it).
    """
    counts = accepted.groupBy(*KEY).agg(F.countDistinct("frame_id").alias("frames"))
    held = stored_keys(stored).dropDuplicates().withColumn("stored", F.lit(True))
    out = counts.join(held, list(KEY), "left").select(
        *KEY, "frames", F.coalesce(F.col("stored"), F.lit(False)).alias("stored")
    )
    return out.where((F.col("frames") >= 2) | F.col("stored"))


def raise_on_duplicates(duplicates: DataFrame) -> None:
    """Raise ``DuplicateKeyError`` naming a repeated key when ``duplicates`` is not empty."""
    first = duplicates.limit(1).collect()
    if first:
        r = first[0]
        raise DuplicateKeyError(
            f"duplicate key (product_id={r['product_id']!r}, trade_id={r['trade_id']}): "
            f"{r['frames']} accepted frame(s), already stored: {r['stored']}"
        )


def enforce_key(accepted: DataFrame, stored: DataFrame, on_duplicate: str = "skip") -> DataFrame:
    """Rows an append may write without repeating a key.

    ``"skip"``: one row per new key (``enforce_key_skip``).  ``"error"``: every
    accepted row, after raising ``DuplicateKeyError`` if any key repeats among
    them or is already stored - a plain insert into a keyed table.
    """
    if on_duplicate == "skip":
        return enforce_key_skip(accepted, stored)
    if on_duplicate == "error":
        raise_on_duplicates(duplicate_key_check(accepted, stored))
        return accepted
    raise ValueError("on_duplicate must be 'skip' or 'error'")
