"""Near-duplicate texts by SimHash fingerprints and ball hashing.

A fingerprint sums up the shingles of a text in 64 bits; near copies differ in few of
them.  Fingerprints within a radius are found by meeting in the middle: two words that
differ in ``r`` bits share a variant that is at most ``r / 2`` flips away from either, so
every fingerprint emits all its variants within half the radius and those that meet on
a variant are compared.

The ball is taken over each half of the fingerprint rather than over all 64 bits.  Of the
four bits in which two fingerprints may differ, one half holds at most two, so that half
shares a variant at one flip.  That is 2 x 33 variants instead of 2081, with the same
pairs found; the full distance is checked where variants meet.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, functions as F

from quarry.llm.rows import map_rows, stored
from quarry.operators.graph import weak_components

SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Signed 64-bit SimHash of the lower-cased (A-Z) ``shingle``-word shingles.

    A text with fewer words is one shingle; a null text or one without words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        grams = iter([tuple(words)])
        count = 1
    else:
        grams = zip(*[words[i:] for i in range(shingle)])
        count = len(words) - shingle + 1
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(join(g), SEED) for g in grams), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, CHUNK):
        bits = np.unpackbits(hashes[start:start + CHUNK].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 4) -> DataFrame:
    """``(id_col, fingerprint bigint)`` for every row, repeated rows included."""
    return map_rows(docs, [text_col], "fingerprint bigint",
                    lambda: lambda text: (fingerprint(text, shingle),), keep=[id_col])


def _ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` bits set."""
    return [sum(1 << b for b in bits)
            for r in range(radius + 1) for bits in combinations(range(width), r)]


def close_pairs(prints: DataFrame, max_bits: int = 4, blocks: int = 2) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of the distinct 64-bit values in column ``fingerprint``
    that differ in 1 to ``max_bits`` bits, each pair once.

    ``blocks`` divides the 64 bits; with 1 the variants are those of the whole
    fingerprint.  One block always holds at most ``max_bits // blocks`` of the differing
    bits, so no pair is lost for any number of blocks.
    """
    if 64 % blocks:
        raise ValueError("blocks must divide 64")
    width = 64 // blocks
    radius = max_bits // blocks
    # Two balls of these radii around words that differ in `radius` bits always meet.
    ball = _ball(width, (radius + 1) // 2)
    low = (1 << width) - 1

    def variants(name: str) -> DataFrame:
        parts = F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", i * width)
                          .bitwiseAND(F.lit(low if width < 64 else -1)).alias("part")) for i in range(blocks)])
        masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("bigint") for m in ball])
        return (prints.select("fingerprint").distinct()
                .select(F.col("fingerprint").alias(name), F.explode(parts).alias("_p"))
                .select(name, "_p.*", F.explode(masks).alias("mask"))
                .select(name, "block", F.col("part").alias(f"part_{name}"),
                        F.col("part").bitwiseXOR(F.col("mask")).alias("variant")))

    # Two parts share several variants; the pair is taken at one of them only, which is the
    # first part with the lower half of the differing bits flipped.
    differing = F.col("part_a").bitwiseXOR(F.col("part_b"))
    middle, left = F.col("part_a"), differing
    for flips in range(1, radius // 2 + 1):
        lowest = left.bitwiseAND(-left)
        middle = F.when(F.bit_count(differing) >= 2 * flips, middle.bitwiseXOR(lowest)).otherwise(middle)
        left = left.bitwiseXOR(lowest)
    near = ((F.col("a") < F.col("b")) & (F.col("variant") == middle)
            & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    # Spark sizes the exploded variants by the fingerprints they come from; left to itself, it
    # would broadcast them.
    met = variants("a").join(variants("b").hint("merge"), ["block", "variant"])
    return met.where(near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Every row's fingerprint and group: ``(id_col, fingerprint bigint, component_id)``.

    Fingerprints that differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id that links reach.  Equal fingerprints are one
    node of the link graph, so thousands of copies cost no pairs.  Rows without words
    share fingerprint 0 and are linked like any other.  Rows with a null id keep a null
    component unless their fingerprint is linked to a row with an id.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first")), "classes")
    links = stored(close_pairs(classes, max_bits), "links")
    linked = weak_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    linked = stored(linked.select(F.col("node").alias("fingerprint"), F.col("component").alias("_root")), "roots")
    rooted = classes.join(linked, "fingerprint", "left").select(
        "fingerprint", "_first", F.coalesce("_root", "fingerprint").alias("_root"))
    lowest = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"))
    of_class = rooted.join(lowest, "_root").select("fingerprint", "component_id")
    return prints.join(of_class, "fingerprint").select(id_col, "fingerprint", "component_id")
