"""Removal of lines that occur earlier in the corpus, equal or with a few edits.

Equal lines are grouped by hash.  For the rest, a line is cut into one segment
more than the edits allowed, so that a similar line holds one of them
unchanged, at a place that the two lengths narrow down.  Segments and the
substrings that may match them meet in a join; a sketch of each line's letter
pairs rules out most chance meetings, and a banded bit-parallel edit distance
decides on the others.

Many lines of one template share a segment.  What is left of two similar lines
without a segment they share is as similar as they are, so the lines under a
crowded key are filed again by what is left of them, until each key files few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import join_measured, read_table
from tallyspark.llm.words import BLOCK, mix, run_hashes, running_sums
from tallyspark.session import materialize

MAX_EDITS = 2
#: Shorter lines, without the white space around them, repeat only lines equal to them.
MIN_CHARACTERS = 20
#: Lines that a key may file before they are filed again by what else they hold.
CROWD = 50
#: How much shorter a similar line may be, which of its segments is unchanged, and how far edits may have moved that.
#: Edits before a segment move it by their number at most, and so do those behind it.
PROBES = [
    (less, slot, shift)
    for less in range(MAX_EDITS + 1)
    for slot in range(MAX_EDITS + 1)
    for shift in range(max(-slot, less - MAX_EDITS + slot), min(slot, less + MAX_EDITS - slot) + 1)
]
#: Characters laid out at once.  The arrays made of them take about 80 bytes for each, in every Python worker.
STRETCH = BLOCK // 4
#: Characters after which a text may be cut at the next line break, to be read in parts.
PIECE = STRETCH // 4

_IS_WHITE = np.array([chr(c).isspace() for c in range(0x3002)])


@dataclass
class Lines:
    """Lines of some texts, without the white space around them: where they come from and where they stand in `codes`."""

    codes: np.ndarray
    sums: np.ndarray
    text: np.ndarray
    number: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def pick(self, wanted: np.ndarray) -> Lines:
        return Lines(self.codes, self.sums, self.text[wanted], self.number[wanted], self.start[wanted], self.length[wanted])

    def hashes(self) -> np.ndarray:
        return run_hashes(self.sums, self.start, self.start + self.length)

    def segments(self, less: int, slot: int, shift: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What stands `shift` behind the place that a segment has in lines `less` characters shorter: start, size and key."""
        length = np.maximum(self.length - less, 0)
        cut = slot * length // (MAX_EDITS + 1)
        size = (slot + 1) * length // (MAX_EDITS + 1) - cut
        at = np.clip(cut + shift, 0, self.length - size)
        content = run_hashes(self.sums, self.start + at, self.start + at + size)
        return at, size, content ^ mix((length * (MAX_EDITS + 1) + slot).astype(np.uint64))

    def segment_keys(self) -> np.ndarray:
        """Where each line is filed: by its length, and the place and content of its MAX_EDITS + 1 segments."""
        return np.stack([self.segments(0, slot, 0)[2] for slot in range(MAX_EDITS + 1)], axis=1)

    def probe_keys(self) -> np.ndarray:
        """Where lines of the same length or a little less are filed that may be similar to each line."""
        return np.stack([self.segments(*probe)[2] for probe in PROBES], axis=1)

    def pair_sketches(self) -> np.ndarray:
        """64 parities of letter pairs for each line; an edit turns four of them at most."""
        pairs = mix(self.codes[:-1] * np.uint64(3) + self.codes[1:])
        parities = np.zeros(len(self.codes), dtype=np.uint64)
        np.bitwise_xor.accumulate(np.uint64(1) << (pairs >> np.uint64(58)), out=parities[1:])
        return parities[self.start + self.length - 1] ^ parities[self.start]


def _pieces(text: str) -> Iterator[tuple[int, str]]:
    """The text in pieces of whole lines, each with the number of its first line."""
    at = number = 0
    while (end := text.find("\n", at + PIECE)) >= 0:
        yield number, text[at:end]
        number += text.count("\n", at, end + 1)
        at = end + 1
    yield number, text[at:]


def _lay_out(held: list[tuple[int, int, str]]) -> Lines:
    texts, firsts, pieces = zip(*held)
    points = np.frombuffer("\n".join(pieces).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    breaks = np.flatnonzero(points == ord("\n"))
    inside = np.flatnonzero(~_IS_WHITE[np.minimum(points, len(_IS_WHITE) - 1)])
    begin = np.searchsorted(inside, np.append(0, breaks + 1))
    end = np.searchsorted(inside, np.append(breaks, len(points)))
    counts = np.array([piece.count("\n") + 1 for piece in pieces])
    number = np.arange(len(begin)) - np.repeat(np.cumsum(counts) - counts - np.array(firsts), counts)
    full = np.flatnonzero(end > begin)
    start, stop = inside[begin[full]], inside[end[full] - 1] + 1
    codes = mix(points.astype(np.uint64) + np.uint64(1))
    return Lines(codes, running_sums(codes), np.repeat(np.array(texts), counts)[full], number[full], start, stop - start)


def read_lines(texts: pa.Array) -> Iterator[Lines]:
    """All lines with a letter or other mark, a bounded stretch of text at a time; a null has none."""
    held, size = [], 0
    for row, text in enumerate(texts):
        for first, piece in _pieces(text.as_py() or ""):
            if held and size + len(piece) >= STRETCH:
                yield _lay_out(held)
                held, size = [], 0
            held.append((row, first, piece))
            size += len(piece) + 1
    if held:
        yield _lay_out(held)


def within_edits(a: str, b: str, edits: int = MAX_EDITS) -> bool:
    """Whether `edits` insertions, deletions and replacements turn a into b.

    states[e] has a bit for each beginning of `a` that e edits turn into the
    beginning of `b` read so far.  Only beginnings of nearly that length can
    matter, so a band of 2 * edits + 1 bits holds them.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << (i + edits)
    band = (1 << (2 * edits + 1)) - 1
    states = [((1 << (e + 1)) - 1) << edits for e in range(edits + 1)]
    for j, letter in enumerate(b):
        same = places.get(letter, 0) >> j
        new = [states[0] & same & band]
        for e in range(1, edits + 1):
            new.append(((states[e] & same) | states[e - 1] | (states[e - 1] >> 1) | (new[e - 1] << 1)) & band)
        if not new[edits]:
            return False
        states = new
    return bool(states[edits] >> (len(a) - len(b) + edits) & 1)


def _long_lines(batch: pa.RecordBatch) -> Iterator[Lines]:
    for lines in read_lines(batch.column("text")):
        yield lines.pick(lines.length >= MIN_CHARACTERS)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.reshape(-1).view(np.int64))


def _hashed_lines(documents: DataFrame) -> DataFrame:
    """Every line with a letter or other mark, and whether it is long enough to be compared with similar ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in read_lines(batch.column("text")):
                columns = [batch.column("doc_id").take(pa.array(lines.text)), pa.array(lines.number, pa.int32()), _signed(lines.hashes())]
                columns.append(pa.array(lines.length >= MIN_CHARACTERS))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "hash", "long"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, line int, hash long, long boolean")


def _with_places(documents: DataFrame, places: DataFrame) -> DataFrame:
    """Texts with the numbers of the lines named in `places` (doc_id, lines)."""
    return join_measured(documents.select("doc_id", "text"), places, "doc_id", "inner", 24 + 4 * F.size("lines"))


def _filed_lines(documents: DataFrame, places: DataFrame) -> DataFrame:
    """Per line in `places`: the keys it is filed under and those it probes, with its sketch and length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("lines")
            named = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy()) << 32 | wanted.flatten().to_numpy()
            for lines in _long_lines(batch):
                lines = lines.pick(np.isin(lines.text << 32 | lines.number, named))
                doc_ids, sketches = batch.column("doc_id").take(pa.array(lines.text)), lines.pair_sketches()
                for probe, keys in ((False, lines.segment_keys()), (True, lines.probe_keys())):
                    each = np.repeat(np.arange(len(keys)), keys.shape[1])
                    columns = [doc_ids.take(pa.array(each)), pa.array(lines.number[each], pa.int32()), _signed(keys), _signed(sketches[each])]
                    columns += [pa.array(lines.length[each], pa.int32()), pa.array(np.full(len(each), probe))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "key", "sketch", "n", "probe"])

    return _with_places(documents, places).mapInArrow(run, "doc_id long, line int, key long, sketch long, n int, probe boolean")


def _line_texts(documents: DataFrame, places: DataFrame) -> DataFrame:
    """The lines named in `places`, without the white space around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, numbers in zip(batch.column("doc_id"), batch.column("text"), batch.column("lines")):
                lines = (text.as_py() or "").split("\n")
                numbers = [n for n in numbers.as_py() if n < len(lines)]  # another row of the document may be shorter
                columns = [pa.array([doc_id.as_py()] * len(numbers), pa.int64()), pa.array(numbers, pa.int32()), pa.array([lines[n].strip() for n in numbers])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "content"])

    return _with_places(documents, places).mapInArrow(run, "doc_id long, line int, content string")


def _per_document(places: DataFrame, name: str) -> DataFrame:
    return materialize(places.groupBy("doc_id").agg(F.collect_set("line").alias("lines")), name)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, about STRETCH characters of `content` at a time."""
    part = np.cumsum(pc.utf8_length(batch.column("content")).to_numpy().astype(np.int64)) // STRETCH
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    for begin, end in zip(cuts, cuts[1:]):
        yield batch.slice(begin, end - begin)


def _filed_again(rows: DataFrame) -> DataFrame:
    """`rows` under keys made of their key and a segment of their content, which then lacks that segment.

    Rows that probe are repeated for each of PROBES; `less` is how much shorter
    the lines under their key are, and null if that is still open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches if len(batch) for part in _parts(batch)):
            contents = part.column("content").to_pylist()
            length = np.array([len(c) for c in contents])
            codes = mix(np.frombuffer("".join(contents).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1))
            lines = Lines(codes, running_sums(codes), np.arange(len(length)), np.zeros_like(length), np.cumsum(length) - length, length)
            group = mix(part.column("key").to_numpy().view(np.uint64))
            probe = part.column("probe").to_numpy(zero_copy_only=False)
            known = pc.fill_null(part.column("less"), -1).to_numpy()
            for less, slot, shift in PROBES:
                wanted = np.flatnonzero(np.where(probe, (known == less) | (known < 0), less == 0 and shift == 0))
                at, size, keys = lines.segments(less, slot, shift)
                rests = [contents[i][: at[i]] + contents[i][at[i] + size[i] :] for i in wanted]
                new = {"key": _signed((keys ^ group)[wanted]), "less": pa.array(np.full(len(wanted), less), pa.int32()), "content": pa.array(rests, pa.string())}
                same = part.take(pa.array(wanted))
                yield pa.RecordBatch.from_arrays([new.get(c, same.column(c)) for c in same.schema.names], same.schema.names)

    return rows.mapInArrow(run, rows.schema)


def _crowded_keys(keys: DataFrame) -> DataFrame:
    return materialize(keys.where("not probe").groupBy("key").count().where(F.col("count") > CROWD).select("key"), "line-crowded")


def _meetings(keys: DataFrame, crowded: DataFrame) -> DataFrame:
    """Pairs of lines (later, earlier) that meet under a key that is not crowded and may be similar."""
    filed = join_measured(keys.where("not probe"), crowded, "key", "left_anti", 24)
    filed = filed.select("key", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "line", "sketch", "n")))
    place, other = F.struct("doc_id", "line"), F.struct(F.col("other_doc_id").alias("doc_id"), F.col("other_line").alias("line"))
    close = F.bit_count(F.col("sketch").bitwiseXOR(F.col("other_sketch"))) <= 4 * MAX_EDITS
    once = (F.col("other_n") < F.col("n")) | ((F.col("other_n") == F.col("n")) & (other < place))
    met = keys.where("probe").join(filed, "key").where(close & once)
    return met.select(F.greatest(place, other).alias("later"), F.least(place, other).alias("earlier"))


def candidate_pairs(documents: DataFrame, firsts: DataFrame) -> DataFrame:
    """Pairs (later, earlier) of the lines in `firsts` (doc_id, line) that may be similar; no similar pair is missing.

    A line meets at most CROWD others under a key, or as many as there are
    texts of MAX_EDITS characters where lines differ in no more than those.
    """
    keys = materialize(_filed_lines(documents, _per_document(firsts, "line-firsts")), "line-keys")
    crowded = _crowded_keys(keys)
    pairs = _meetings(keys, crowded)
    if not crowded.isEmpty():
        lines = join_measured(keys, crowded, "key", "left_semi", 24).select("doc_id", "line", "sketch", "n").dropDuplicates(["doc_id", "line"])
        lines = materialize(lines, "line-crowds")
        texts = _line_texts(documents, _per_document(lines, "line-crowd-places")).dropDuplicates(["doc_id", "line"])
        roles = F.explode(F.array(F.lit(False), F.lit(True))).alias("probe")
        whole = lines.join(texts, ["doc_id", "line"]).select("*", roles, F.lit(0).cast("long").alias("key"), F.lit(None).cast("int").alias("less"))
        # Written before it is filed once more: a task that does both at once needs two Python workers.
        keys = materialize(join_measured(_filed_again(whole), crowded, "key", "left_semi", 24), "line-crowd-keys")
    while not crowded.isEmpty():
        keys = materialize(_filed_again(join_measured(keys, crowded, "key", "left_semi", 24)), "line-keys-again")
        crowded = _crowded_keys(keys.where(F.char_length("content") > MAX_EDITS))
        pairs = pairs.union(_meetings(keys, crowded))
    return materialize(pairs.distinct(), "line-pairs")


def _similar_lines(documents: DataFrame, firsts: DataFrame) -> DataFrame:
    """Of the lines in `firsts` (doc_id, line), those that are similar to an earlier one."""
    pairs = candidate_pairs(documents, firsts)
    ends = pairs.select("later.*").union(pairs.select("earlier.*")).distinct()
    texts = materialize(_line_texts(documents, _per_document(ends, "line-ends")), "line-texts")
    texts = texts.dropDuplicates(["doc_id", "line"]).select(F.struct("doc_id", "line").alias("place"), "content")
    left, right = texts.select(F.col("place").alias("later"), F.col("content").alias("a")), texts.select(F.col("place").alias("earlier"), F.col("content").alias("b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = [within_edits(a.as_py(), b.as_py()) for a, b in zip(batch.column("a"), batch.column("b"))]
            yield batch.select(["doc_id", "line"]).filter(pa.array(right, pa.bool_()))

    compared = pairs.join(left, "later").join(right, "earlier").select("later.*", "a", "b")
    return compared.mapInArrow(verify, "doc_id long, line int").distinct()


def repeated_lines(documents: DataFrame) -> DataFrame:
    """doc_id and the numbers (from 0) of its lines that an earlier line repeats, for documents with such lines.

    Lines come in the order of doc_id and line number.  Of equal lines the
    first stays, unless it is within MAX_EDITS edits of a line before it and
    both have MIN_CHARACTERS or more.  Blank lines repeat nothing.
    Rows with the same doc_id count as copies of one document.
    """
    lines = materialize(_hashed_lines(documents), "line-hashes")
    firsts = lines.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.max(F.struct("doc_id", "line")).alias("last"), F.max("long").alias("long"))
    firsts = materialize(firsts, "line-distinct")
    similar = materialize(_similar_lines(documents, firsts.where("long").select("first.*")), "line-similar").withColumn("similar", F.lit(True))
    judged = firsts.select("hash", "first", "last", "first.*").join(similar, ["doc_id", "line"], "left")
    gone = judged.where("similar or first != last").select("hash", "first", F.coalesce("similar", F.lit(False)).alias("similar"))
    places = lines.join(gone, "hash").where(F.col("similar") | (F.struct("doc_id", "line") != F.col("first")))
    return _per_document(places, "line-repeated")


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """`documents` with all columns, their texts without repeated lines.

    Null and empty texts stay as they are; a text of nothing but repeated lines
    becomes empty.  No row is dropped.
    """
    repeated = repeated_lines(documents).select(F.col("doc_id").alias("repeated_doc"), F.col("lines").alias("repeated"))
    rows = documents.select(F.struct("*").alias("row"))  # its columns may have any names
    joined = join_measured(rows, repeated, F.col("row.doc_id") == F.col("repeated_doc"), "left", 24 + 4 * F.size("repeated"))

    def kept(lines: Column) -> Column:  # array_except hashes the numbers, so a text of many short lines takes linear time
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "repeated")
        return F.array_join(F.transform(numbers, lambda i: lines[i]), "\n")

    text = F.col("row.text")
    split_once = F.transform(F.array(F.split(text, "\n")), kept)[0]
    text = F.when(F.col("repeated").isNull() | text.isNull(), text).otherwise(split_once)
    return joined.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in documents.columns])


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that occur earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
