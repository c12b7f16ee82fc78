"""Near-duplicate documents: an exact Jaccard join over word shingles.

Documents with equal shingle sets count as one.  The others are partitioned
into groups of similar documents, and a token-group matrix records which
shingles occur in each group.  For every document the matrix bounds the overlap
with each group; only groups that can hold a similar document are opened.

A document needs to enter the matrix only with its first shingles in one
common order: two sets that are similar enough share one of those, and a good
part of them if their sizes are close.  The order puts shingles of frequent
passages last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.tables import filter_bits, join_measured, passes_filter, read_table
from tallyspark.llm.words import mix, shingle_set
from tallyspark.session import materialize

SHINGLE_WORDS = 5
#: Two documents link if 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Shingles that the common order puts last: the most frequent ones, of those seen so often in one stretch of input.
FREQUENT_SHINGLES, SEEN_TOGETHER, STRETCH = 500_000, 3, 2_000_000
#: Independent minima by which similar documents find their first group.
GROUP_KEYS = 4
#: A sketch counts the shingles in equal parts of the hash range; a larger set has more parts, with so many shingles each at most.
PART_SHINGLES, FEWEST_PARTS = 4, 256
#: Words of 64 bits that say of which of the fewest parts the count is odd; they rule out pairs within a join.
PARITY_LONGS = FEWEST_PARTS // 64


def frequent_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and counts of the most frequent shingles.

    They only set the order in which shingles are compared: a frequent one that
    is missing here costs time, never a link.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in batch.column("text"):
                held.append(shingle_set(text.as_py(), SHINGLE_WORDS))
                size += len(held[-1])
                if size >= STRETCH:
                    yield _often(held)
                    held, size = [], 0
        if held:
            yield _often(held)

    sums = documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = sums.orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toArrow()
    hashes = rows.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], rows.column("n").to_numpy()[order]


def _often(held: list[np.ndarray]) -> pa.RecordBatch:
    hashes, counts = np.unique(np.concatenate(held), return_counts=True)
    often = counts >= SEEN_TOGETHER
    return pa.RecordBatch.from_arrays([pa.array(hashes[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])


def first_shingles(shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """The beginning of a set in the common order, and the share of rare shingles in the set.

    Similar sets have a common shingle in their beginnings.
    """
    n = len(shingles)
    length = n - (PERCENT * n + 99) // 100 + 1
    at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    often = frequent[at] == shingles if len(frequent) else np.zeros(n, dtype=bool)
    rare, common = shingles[~often], shingles[often]
    return np.concatenate([rare, common[np.argsort(counts[at[often]], kind="stable")]])[:length], len(rare) / n


def count_sketch(shingles: np.ndarray) -> bytes:
    """How many shingles are in each part of the hash range, up to 255; one shingle more or less changes one count by one."""
    bits = max(len(shingles) // PART_SHINGLES, FEWEST_PARTS - 1).bit_length()
    return np.minimum(np.bincount(shingles >> np.uint64(64 - bits), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each of 256 parts of the hash range holds an odd number of shingles; one shingle more or less turns one bit."""
    return np.packbits(np.bincount(shingles >> np.uint64(56), minlength=FEWEST_PARTS).astype(np.uint8) & 1).view(np.int64)


def least_difference(x: bytes, y: bytes) -> int:
    """A bound, from their sketches, of how many shingles only one of two sets has."""
    parts = min(len(x), len(y))
    a, b = (np.minimum(np.frombuffer(s, dtype=np.uint8).reshape(parts, -1).sum(axis=1, dtype=np.int64), 255) for s in (x, y))
    return int(np.abs(a - b).sum())


def _possible_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs a, b of those rows (a, b, n, m, sketch, other_sketch) whose sketches don't rule out that the sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n").to_numpy() + batch.column("m").to_numpy()
            differ = map(least_difference, batch.column("sketch").to_pylist(), batch.column("other_sketch").to_pylist())
            possible = (100 + PERCENT) * np.fromiter(differ, dtype=np.int64, count=len(batch)) <= (100 - PERCENT) * sizes
            yield batch.select(["a", "b"]).filter(pa.array(possible))

    return pairs.select("a", "b", "n", "m", "sketch", "other_sketch").mapInArrow(run, "a long, b long")


def _describe(documents: DataFrame) -> DataFrame:
    """Per document: its set's size, share of rare shingles and digest, its group keys, sketch and first shingles."""
    order = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, rares, digests, keys, odd, sketches, firsts = [], [], [], [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), SHINGLE_WORDS)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                salted = [mix(shingles ^ np.uint64(k + 1)).min().view(np.int64) for k in range(GROUP_KEYS)] if len(shingles) else []
                keys.append(np.array(salted, dtype=np.int64))
                odd.append(parities(shingles))
                sketches.append(count_sketch(shingles))
                first, rare = first_shingles(shingles, *order.value) if len(shingles) else (shingles, 0.0)
                firsts.append(first.view(np.int64))
                rares.append(rare)
            longs = pa.list_(pa.int64())
            columns = [pa.array(sizes, pa.int64()), pa.array(rares, pa.float64()), pa.array(digests, pa.binary()), pa.array(keys, longs), pa.array(odd, longs), pa.array(sketches, pa.binary()), pa.array(firsts, longs)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "rare", "digest", "keys", "parity", "sketch", "firsts"])

    columns = "doc_id long, n long, rare double, digest binary, keys array<long>, parity array<long>, sketch binary, firsts array<long>"
    return documents.select("doc_id", "text").mapInArrow(run, columns)


def _whole_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and shingles of the named documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), SHINGLE_WORDS).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    wanted = join_measured(documents.select("doc_id", "text"), ids, "doc_id", "left_semi", 16)
    return wanted.mapInArrow(run, "doc_id long, shingles array<long>")


def _links(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar enough."""
    pairs = materialize(pairs, "similar-pairs")
    ids = materialize(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "similar-ids")
    sets = materialize(_whole_sets(documents, ids), "similar-sets")
    sets = sets.repartition("doc_id")  # dealt out once for both sides
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    similar = 100 * shared >= PERCENT * (F.size("x") + F.size("y") - shared)
    return materialize(pairs.join(left, "a").join(right, "b").where(similar).select("a", "b"), "similar-links")


def _entries(members: DataFrame, spread: DataFrame) -> DataFrame:
    """doc_id, n, group, at, shingle: the documents' first shingles, as far as they are in `spread`."""
    bits = members.sparkSession.sparkContext.broadcast(filter_bits(spread))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts = batch.column("firsts")
            shingles, length = firsts.flatten().to_numpy(), firsts.value_lengths().to_numpy()
            wanted = np.flatnonzero(passes_filter(bits.value, shingles))
            row = np.repeat(np.arange(len(length)), length)[wanted]
            at = wanted - (np.cumsum(length) - length)[row]
            columns = [batch.column(c).take(pa.array(row)) for c in ("doc_id", "n", "group")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(at.astype(np.int32)), pa.array(shingles[wanted])], ["doc_id", "n", "group", "at", "shingle"])

    held = members.select("doc_id", "n", "group", "firsts").mapInArrow(run, "doc_id long, n long, group long, at int, shingle long")
    return held.join(spread, "shingle")


def _close_sizes(n: str, m: str):
    return 100 * F.least(n, m) >= PERCENT * F.greatest(n, m)


def similar_documents(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): n_shingles and component_id.

    component_id is the smallest doc_id that can be reached over links, the
    document's own included.  Documents without words, or with a null text,
    link with nothing.  Rows with the same doc_id count as copies of one document.
    """
    described = materialize(_describe(documents), "similar-described")
    firsts_of = described.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    firsts_of = materialize(firsts_of, "similar-distinct")
    distinct = join_measured(described, firsts_of, ["digest", "doc_id"], "left_semi", 48)

    # groups: of those that share a minimum, each joins the one with the least text of its own, if the two are similar
    keyed = distinct.select("doc_id", "n", "rare", F.posexplode("keys").alias("slot", "key"))
    heads = keyed.groupBy("slot", "key").agg(F.min(F.struct("rare", "doc_id", "n")).alias("head"), F.count("*").alias("members"))
    near = keyed.join(heads.where("members > 1"), ["slot", "key"]).where("doc_id != head.doc_id")
    near = near.withColumn("m", F.col("head.n")).where(_close_sizes("n", "m"))
    near = near.select(F.col("doc_id").alias("a"), F.col("head.doc_id").alias("b"), "n", "m").distinct()
    sketches = distinct.select("doc_id", "sketch").repartition("doc_id")
    near = near.join(sketches.withColumnRenamed("doc_id", "a"), "a")
    near = near.join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("other_sketch")), "b")
    grouped = _links(documents, _possible_pairs(near))
    groups = materialize(connected_components(grouped), "similar-groups").withColumnRenamed("node", "doc_id")

    # matrix: which shingles each group has, by the size of the documents they come from, and how early in the common order
    members = join_measured(distinct.select("doc_id", "n", "parity", "sketch", "firsts"), groups, "doc_id", "left", 32)
    members = members.withColumn("group", F.coalesce("component", "doc_id"))
    spread = members.select("group", F.explode("firsts").alias("shingle")).groupBy("shingle")
    spread = spread.agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("shingle")
    before = F.lag("shingle").over(Window.partitionBy("doc_id").orderBy("at"))
    entries = _entries(members, materialize(spread, "similar-spread")).withColumn("before", before)
    entries = materialize(entries, "similar-entries")
    always = (F.min("before") == F.max("before")) & (F.count("before") == F.count("*"))
    matrix = entries.groupBy("shingle", F.col("group").alias("other"), F.col("n").alias("m")).agg(
        F.min("at").alias("other_at"), F.when(always, F.min("before")).alias("other_before")
    )
    # the first shingle that two sets share bounds their overlap: it and all behind it; a later one adds nothing
    overlap = F.least(F.col("n") - F.col("at"), F.col("m") - F.col("other_at"))
    enough = (100 + PERCENT) * overlap >= PERCENT * (F.col("n") + F.col("m"))
    first = F.coalesce(F.col("before") != F.col("other_before"), F.lit(True))
    met = entries.join(matrix, "shingle").where((F.col("other") < F.col("group")) & _close_sizes("n", "m") & enough & first)
    open_groups = met.select("doc_id", "other", "m").distinct()
    opening = open_groups.join(members.select("doc_id", "n", "parity", "sketch"), "doc_id")
    inside = members.select(F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("group").alias("other"), F.col("parity").alias("other_parity"), F.col("sketch").alias("other_sketch"))
    differ = sum(F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("other_parity", F.lit(i)))) for i in range(PARITY_LONGS))
    possible = (100 + PERCENT) * differ <= (100 - PERCENT) * (F.col("n") + F.col("m"))
    opened = opening.join(inside, ["other", "m"]).where(possible).withColumnRenamed("doc_id", "a")
    links = grouped.union(_links(documents, _possible_pairs(opened)))

    found = connected_components(links)
    copies = firsts_of.join(found, F.col("doc_id") == F.col("node"), "left")
    classes = materialize(copies.select("digest", F.coalesce("component", "doc_id").alias("component")), "similar-classes")
    placed = join_measured(described.select("doc_id", "n", "digest"), classes, "digest", "left", 48)
    return placed.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each component, the row with the smallest doc_id stays."""
    dropped = materialize(similar_documents(documents).where("doc_id != component_id").select("doc_id").distinct(), "similar-dropped")
    return join_measured(documents, dropped, "doc_id", "left_anti", 16)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
