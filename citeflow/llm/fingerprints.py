"""Document fingerprints: every shingle hash below a fixed threshold.

The sketch keeps the same share of any document's shingles, so it grows with
the document, and sketches of very unequal documents can be compared: the
share of A's hashes that B has estimates how much of A is contained in B.
Sketches merge by union.  The smallest hash is always kept, so that no text
with words has an empty sketch.

Everything is built from Spark's own functions and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.llm.native import let

SHINGLE_WORDS = 5
#: One in this many shingle hashes is kept.
SCALE = 2
#: Hashes are compared by 32 bits.
HASH_RANGE = 1 << 32

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def sketch(text: Column, scale: int = SCALE) -> Column:
    """Sorted distinct shingle hashes below the threshold; empty for a text without words.

    A text of fewer than SHINGLE_WORDS words has its whole word sequence as
    its only shingle.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")

    def shingles(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - SHINGLE_WORDS), lambda i: F.xxhash64(*(hashes[i + k] for k in range(SHINGLE_WORDS))))
        whole = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.expr("cast(array() as array<bigint>)"))
        return F.transform(F.when(F.size(hashes) >= SHINGLE_WORDS, runs).otherwise(whole), lambda h: h.bitwiseAND(F.lit(HASH_RANGE - 1)))

    def below(hashes: Column) -> Column:
        kept = F.filter(hashes, lambda h: h < HASH_RANGE // scale)
        return F.when(F.size(kept) > 0, F.array_sort(F.array_distinct(kept))).otherwise(F.slice(F.array_sort(hashes), 1, 1))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), shingles), below)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common; 1 for two texts without words."""
    shared = F.size(F.array_intersect(a, b)).cast("double")
    return F.coalesce(shared / F.nullif(F.size(a) + F.size(b) - shared, F.lit(0.0)), F.lit(1.0))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of A's shingles that B has too; 1 where A has no words."""
    return F.coalesce(F.size(F.array_intersect(a, b)) / F.nullif(F.size(a).cast("double"), F.lit(0.0)), F.lit(1.0))


def as_text(hashes: Column) -> Column:
    """A sketch as a string of eight hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def compare_versions(pairs: DataFrame) -> DataFrame:
    """Fingerprints of each text and its edited version, and how alike the texts are.

    Takes doc_id, text, edited_text and next_text (any further text to compare
    with); a null text counts as empty.  Rows are independent: repeated rows
    and null ids give rows of their own.  Other columns are ignored.
    """
    text, edited = F.coalesce("text", F.lit("")), F.coalesce("edited_text", F.lit(""))
    sketched = pairs.select(
        "doc_id",
        F.char_length(text).cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        sketch(text).alias("own"),
        sketch(edited).alias("edited"),
        sketch(F.col("next_text")).alias("next"),
    )
    return sketched.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
        containment(F.col("edited"), F.col("own")).alias("edited_contained"),
    )
