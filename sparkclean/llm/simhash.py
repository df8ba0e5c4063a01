"""SimHash near-duplicates: exact comparison of 64-bit fingerprints in tiles.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Two fingerprints are linked when they differ in at most ``radius`` bits;
documents are near-duplicates when links connect them, directly or through
others.

Equal fingerprints are merged first, so a group of copies counts once. The bits
are cut into one band more than the radius. Two fingerprints within the radius
are equal in at least one band, so only those with an equal band meet. What meets
is a tile, compared with exclusive-or and bit counts in blocks; blocks whose counts
of set bits differ by more than the radius are skipped without loss. Where many
fingerprints share a band, they are dealt into several tiles by their number of set
bits, and pairs of tiles are skipped in the same way. A tile pair yields at most one
link per fingerprint (to the smallest of its local group), never all pairs.

Texts without words (null, empty or blank) have fingerprint zero and are linked
like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclean.llm.text import without_ids
from sparkclean.operators.graph import connected_components
from sparkclean.session import new_run_dir

SHINGLE = 4
RADIUS = 4
SEED = 42
#: Most fingerprints in a tile, and in a block within it.
TILE = 16_384
BLOCK = 256
#: Most groups that the values of a band are dealt into.
BAND_GROUPS = 8_192


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit fingerprint of ``text``, with ASCII letters lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(g), SEED) for g in grams), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 50_000):
        part = hashes[start : start + 50_000].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of each text as a signed long."""

    @F.pandas_udf("long")
    def hashed(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text)


def _blocks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``values`` sorted by the bit counts of their bytes, and the lowest and highest counts of each block."""
    counts = np.bitwise_count(values.view(np.uint8).reshape(-1, 8)).astype(np.int16)
    order = np.lexsort(counts.T)
    values, counts = values[order], counts[order]
    starts = np.arange(0, len(values), BLOCK)
    return values, np.minimum.reduceat(counts, starts), np.maximum.reduceat(counts, starts)


def _merge(labels: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``labels`` (each a smaller or equal position) after joining the groups of ``x`` and ``y``."""
    while True:
        a, b = labels[x], labels[y]
        apart = a != b
        if not apart.any():
            return labels
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != (up := labels[labels])).any():
            labels = up


def tile_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs within ``radius`` bits do.

    Pairs lie between ``left`` and ``right``, or within ``left`` if ``right`` is None.
    """
    a, low_a, high_a = _blocks(left)
    b, low_b, high_b = (a, low_a, high_a) if right is None else _blocks(right)
    both, shift = (a, 0) if right is None else (np.concatenate([a, b]), len(a))
    labels = np.arange(len(both))
    for i in range(len(low_a)):
        apart = np.maximum(0, np.maximum(low_a[i] - high_b, low_b - high_a[i])).sum(axis=1)
        rows = a[i * BLOCK : (i + 1) * BLOCK, None]
        for j in np.flatnonzero(apart <= radius):
            if right is None and j < i:
                continue
            x, y = np.nonzero(np.bitwise_count(rows ^ b[None, j * BLOCK : (j + 1) * BLOCK]) <= radius)
            if len(x):
                labels = _merge(labels, x + i * BLOCK, y + j * BLOCK + shift)
    linked = np.flatnonzero(labels != np.arange(len(both)))
    return both[linked], both[labels[linked]]


def band_groups(fp: Column, radius: int, groups: int) -> Column:
    """One number per band of ``fp``; fingerprints within ``radius`` bits have at least one in common."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    bands = []
    for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
        value = F.shiftrightunsigned(fp, low).bitwiseAND((1 << high - low) - 1 if high - low < 64 else -1)
        bands.append(F.pmod(F.xxhash64(value), F.lit(groups)) + i * groups)
    return F.array(*bands)


def links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(src, dst) links that connect the distinct fingerprints of column ``fp`` as all pairs within ``radius`` do."""
    groups = min(BAND_GROUPS, 2 * distinct.count() // TILE + 1)
    banded = distinct.select("fp", F.bit_count("fp").alias("bits"), F.explode(band_groups(F.col("fp"), radius, groups)).alias("band"))
    cell = F.struct("bits", F.ceil(F.col("count") / TILE).alias("parts"))
    whole = F.array(F.struct(F.lit(0).alias("bits"), F.lit(1).cast("long").alias("parts")))
    # At most (radius + 1) * BAND_GROUPS rows of up to 65 cells.
    lookup = (
        banded.groupBy("band", "bits")
        .count()
        .groupBy("band")
        .agg((F.sum("count") > TILE).alias("split"), F.collect_list(cell).alias("cells"))
        .select("band", "split", F.when(F.col("split"), F.col("cells")).otherwise(whole).alias("cells"))
    )
    code = lambda bits, part: bits * F.lit(1 << 32) + part
    shipped = (
        banded.join(F.broadcast(lookup), "band")
        .withColumn("bits", F.when(F.col("split"), F.col("bits")).otherwise(0))
        .withColumn("near", F.filter("cells", lambda c: F.abs(c["bits"] - F.col("bits")) <= radius))
        .withColumn("parts", F.filter("near", lambda c: c["bits"] == F.col("bits"))[0]["parts"])
        .withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts")))
        .groupBy("band", "bits", "part")
        .agg(F.collect_list("fp").alias("fps"), F.first("near").alias("near"))
        .withColumn("own", code(F.col("bits"), F.col("part")))
        .withColumn("partner", F.explode("near"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("partner.parts") - 1)))
        .withColumn("other", code(F.col("partner.bits"), F.col("other")))
        .select("band", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "fps")
    )

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        sides = [np.asarray(x, dtype=np.int64).view(np.uint64) for x in pair["fps"]]
        src, dst = tile_links(sides[0], sides[1] if len(sides) > 1 else None, radius)
        return pd.DataFrame({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    return shipped.groupBy("band", "one", "two").applyInPandas(compare, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits; ``component_id`` is the
    smallest doc_id among the documents that links connect.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "simhash")
    docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fp")).write.parquet(f"{path}/documents")
    table = spark.read.parquet(f"{path}/documents")
    table.groupBy("fp").agg(F.min("doc_id").alias("head")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    groups = connected_components(distinct.select(F.col("fp").alias("id")), links(distinct, radius))
    named = distinct.join(groups, F.col("fp") == F.col("id")).select("fp", "head", "component")
    # Written first, so that Spark knows their size and can split a large component in the join.
    named.groupBy("component").agg(F.min("head").alias("component_id")).write.parquet(f"{path}/heads")
    named.join(spark.read.parquet(f"{path}/heads"), "component").select("fp", "component_id").write.parquet(f"{path}/groups")
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return table.join(spark.read.parquet(f"{path}/groups"), "fp").select(
        "doc_id", digits.alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` without those that have a near-duplicate of smaller doc_id; columns as they came."""
    groups = near_duplicates(docs, shingle, radius)
    extra = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return without_ids(docs, extra, new_run_dir(docs.sparkSession, "simhash"))
