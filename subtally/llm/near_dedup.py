"""Near-duplicate documents: weighted sampling of five-word shingles, banding, and exact verification.

A shingle weighs its count times the mean inverse document frequency of its
words. ``sampling`` turns the shingles of a document into a signature that
agrees with another at the rate of their weighted Jaccard similarity. Texts
that agree in a whole band of samples meet. Those that meet any other take
``MARKS`` further samples and keep two bits of each, which are compared where
the texts meet, so that only likely pairs leave the join to be compared exactly.
A pair leaves it once, in one of the bands that it shares.
Texts with a similarity of ``threshold`` or more are linked, and linked
documents form a class.

Equal texts are collapsed first, so a text is compared once however many
copies it has. Within a band, documents are compared with a few pivots, then
with more pivots as long as they belong to different classes. The first pivots
are the texts that share bands with most others: the original of many edited
copies is nearer to all of them than they are to each other. A band of many near
copies is thus mostly linked by a number of comparisons in proportion to its
size, and no pair whose link could join two classes is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from subtally.llm.hashing import mix, small, windows, words
from subtally.llm.sampling import sampler
from subtally.llm.storage import discard, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, SAMPLES_PER_BAND = 25, 5
WORD_SLOTS = 1 << 16
MARK_ROUNDS = 4
MARKS = MARK_ROUNDS * BANDS * SAMPLES_PER_BAND
MARK_WORDS = -(-MARKS // 64)
FIRST_PIVOTS, PIVOT_GROWTH = 4, 16
BROADCAST_NODES = 500_000


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The class of each document: ``doc_id``, ``class_id`` (the smallest ``doc_id`` in it).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Equal
    texts share a class, empty ones too. A null text is alone in its class.
    Rows with the same ``doc_id`` count as one document, and rows without one
    are left out. An empty table gives an empty result.
    """
    known = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    rarity = word_rarity(known)
    sketches = stored(known.select("doc_id", "text", F.md5("text").alias("text_key")).mapInArrow(
        _sketch(rarity), "doc_id long, text_key string, bands array<long>"), "sketches")
    text_key = F.coalesce("text_key", F.col("doc_id").cast("string"))
    texts = stored(sketches.groupBy(text_key.alias("text_key")).agg(
        F.min("doc_id").alias("node"), F.any_value("bands").alias("bands")), "texts")
    roots = _linked(known, texts, rarity, threshold)
    same_text = texts.join(roots, "node", "left").select("text_key", F.coalesce("root", "node").alias("root"))
    classes = sketches.select("doc_id", text_key.alias("text_key")).join(same_text, "text_key")
    return classes.groupBy("doc_id").agg(F.min("root").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest ``doc_id``.

    Rows without a ``doc_id`` are kept.
    """
    later = near_duplicates(docs, threshold).where("doc_id != class_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by hash slot of a word, over all texts.

    The table has ``WORD_SLOTS`` entries whatever the size of the corpus, so
    it can be sent to every task.
    """
    counts = docs.select("text").mapInArrow(_document_counts, "slot int, documents long").groupBy("slot").agg(
        F.sum("documents").alias("documents")).collect()
    frequency = np.zeros(WORD_SLOTS + 1)
    for slot, documents in counts:
        frequency[slot] = documents
    return (1 + np.log((frequency[-1] + 1) / (frequency[:-1] + 1))).astype(np.float32)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(WORD_SLOTS + 1, np.int64)
    for batch in small(batches):
        codes, at = words(batch["text"])
        slots = (codes & np.uint64(WORD_SLOTS - 1)).astype(np.int64)
        for k in range(len(batch)):
            counts[np.unique(slots[at[k]:at[k + 1]])] += 1
        counts[-1] += len(batch)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"slot": used.astype(np.int32), "documents": counts[used]})


def _shingles(texts: pa.Array, rarity: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct shingles of each text in ascending order, and their weights."""
    codes, at = words(texts)
    weight = rarity[(codes & np.uint64(WORD_SLOTS - 1)).astype(np.int64)]
    runs = windows(codes, SHINGLE_WORDS)
    means = sum((weight[k:k + len(runs)] for k in range(SHINGLE_WORDS)), np.zeros(len(runs), np.float32)) / SHINGLE_WORDS
    for lo, hi in zip(at[:-1], at[1:], strict=True):
        if hi - lo >= SHINGLE_WORDS:
            found, first, counts = np.unique(runs[lo:hi - SHINGLE_WORDS + 1], return_index=True, return_counts=True)
            yield found, counts * means[lo:][first]
        elif hi > lo:  # too short for a shingle: all of its words are one
            yield windows(codes[lo:hi], int(hi - lo)), weight[lo:hi].mean(keepdims=True)
        else:
            yield codes[:0], weight[:0]


def _sketch(rarity: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = sampler(BANDS * SAMPLES_PER_BAND)
        band = np.arange(BANDS, dtype=np.uint64)
        for batch in small(batches):
            bands = []
            for terms, weights in _shingles(batch["text"], rarity):
                if len(terms):
                    taken = samples.sample(terms, weights).reshape(BANDS, SAMPLES_PER_BAND)
                    together = band
                    for k in range(SAMPLES_PER_BAND):
                        together = mix(together ^ taken[:, k])
                    bands.append(together.view(np.int64))
                else:
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "text_key", "bands"])
    return sketch


def _marked(rarity: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Two bits of each of ``MARKS`` samples: ``MARK_WORDS`` numbers with the first bits, and as many with the second.

    Each round renames the terms, so that they reach other draws of the same table.
    """
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = sampler(BANDS * SAMPLES_PER_BAND)
        for batch in small(batches):
            marks = np.zeros((len(batch), 2, MARK_WORDS * 8), np.uint8)
            for k, (terms, weights) in enumerate(_shingles(batch["text"], rarity)):
                taken = []
                for turn in range(1, MARK_ROUNDS + 1):
                    renamed = mix(terms ^ np.uint64(turn))
                    order = renamed.argsort()
                    taken.append(samples.sample(renamed[order], weights[order]))
                bits = (np.concatenate(taken) >> np.array([[62], [63]], np.uint64)).astype(np.uint8) & 1
                packed = np.packbits(bits, axis=1)
                marks[k, :, :packed.shape[1]] = packed
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(list(marks.reshape(len(batch), -1).view(np.int64)), pa.list_(pa.int64()))], ["node", "marks"])
    return marked


def _likely(threshold: float) -> Column:
    """Whether few enough marks differ: a pair at the threshold misses this by three standard deviations.

    This runs for every pair that meets. The expression is kept short, as Java
    only compiles methods of up to 8000 bytes.
    """
    differing = (1 - threshold) * 3 / 4  # different samples share their two bits in one of four cases
    most = MARKS * differing + 3 * (MARKS * differing * (1 - differing)) ** 0.5
    found = F.lit(0)
    for k in range(MARK_WORDS):
        first, second = (F.get("marks_a", F.lit(at)).bitwiseXOR(F.get("marks_b", F.lit(at))) for at in (k, k + MARK_WORDS))
        found += F.bit_count(first.bitwiseOR(second))
    return found <= most


def _vectors(rarity: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = list(_shingles(batch["text"], rarity))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([t.tobytes() for t, _ in found], pa.binary()),
                 pa.array([w.astype(np.float32).tobytes() for _, w in found], pa.binary())],
                ["node", "terms", "weights"])
    return vectors


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger ones, for sorted terms with weights."""
    at = np.searchsorted(a[0], b[0])
    at[at == len(a[0])] = 0
    both = a[0][at] == b[0]
    shared = np.minimum(a[1][at[both]], b[1][both]).sum(dtype=np.float64)
    return float(shared / (a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64) - shared))


def _similar(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = [(np.frombuffer(t, np.uint64), np.frombuffer(w, np.float32))
                      for side in "ab" for t, w in zip(batch[f"terms_{side}"].to_pylist(),
                                                       batch[f"weights_{side}"].to_pylist(), strict=True)]
            near = [weighted_jaccard(a, b) >= threshold
                    for a, b in zip(vector[:len(batch)], vector[len(batch):], strict=True)]
            yield batch.select(["root_a", "root_b"]).filter(pa.array(near, pa.bool_()))
    return similar


_PAIR = ["node_a", "node_b", "root_a", "root_b"]


def _linked(docs: DataFrame, texts: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """The class of every text that shares a band with another: ``node``, ``root``."""
    in_band = texts.select("node", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(in_band.join(shared, "band"), "members")
    central = stored(members.groupBy("node").agg(F.sum("members").alias("met"), F.collect_set(F.struct("band", "members")).alias("places")).select(
        "node", "met", F.col("places.band").alias("bands"), F.col("places.members").alias("sizes")), "central")
    place = F.row_number().over(W.partitionBy("band").orderBy(F.desc("met"), "node"))
    first = stored(members.where(F.col("members") > FIRST_PIVOTS).join(central.select("node", "met"), "node").withColumn("place", place).where(
        F.col("place") <= FIRST_PIVOTS).select("band", "node", (-F.col("place")).cast("double").alias("rank"),
                                               F.collect_set("band").over(W.partitionBy("node")).alias("bands")), "first-pivots")
    roots = stored(_texts_of(docs, central).mapInArrow(_marked(rarity), "node long, marks array<long>").join(
        central.select("node", "bands", "sizes"), "node").withColumn("root", F.col("node")), "roots")
    largest = members.agg(F.max("members")).first()[0] or 0
    lowest, highest = 0, 0
    while lowest < largest:
        placed = roots.select("node", "root", "marks", "bands", F.inline(F.arrays_zip(F.col("bands").alias("band"), F.col("sizes").alias("members")))).where(
            F.col("members") > (lowest if highest else FIRST_PIVOTS)).withColumn("rank", F.col("members") * _unit("node"))  # others have no pivot now
        pivot = (placed.where((F.col("rank") >= lowest) & (F.col("rank") < highest)) if highest else first.join(roots.drop("bands"), "node")).select(
            "band", *[F.col(name).alias(f"{name}_b") for name in ("node", "root", "marks", "bands", "rank")])
        pairs = placed.withColumnsRenamed({name: f"{name}_a" for name in ("node", "root", "marks", "bands")}).join(pivot, "band").where(
            "root_a != root_b and (rank_b < rank or (rank_b = rank and node_b < node_a))").where(_likely(threshold)).where(
                "band = array_min(array_intersect(bands_a, bands_b))").select(*_PAIR)
        links = _compared(pairs, docs, rarity, threshold)
        if not links.isEmpty():
            merged = components(links).toDF("root", "merged")
            before, roots = roots, stored(roots.join(merged, "root", "left").select(
                "node", "marks", "bands", "sizes", F.coalesce("merged", "root").alias("root")), "roots")
            discard(before)
        lowest, highest = highest, highest * PIVOT_GROWTH or FIRST_PIVOTS
    discard(members, central, first)
    return roots


def _texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``nodes``, each once."""
    nodes = nodes.select("node")
    if nodes.count() <= BROADCAST_NODES:  # only the texts that are wanted are shuffled then
        nodes = F.broadcast(nodes)
    return docs.join(nodes, docs["doc_id"] == nodes["node"], "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "text")


def _compared(pairs: DataFrame, docs: DataFrame, rarity: np.ndarray, threshold: float) -> DataFrame:
    """The classes ``root_a``, ``root_b`` of the pairs that are similar."""
    pairs = stored(pairs, "likely")
    nodes = pairs.select(F.explode(F.array("node_a", "node_b")).alias("node")).distinct()
    vectors = stored(_texts_of(docs, nodes).mapInArrow(_vectors(rarity), "node long, terms binary, weights binary"), "vectors")
    both = pairs
    for side in "ab":
        both = both.join(vectors.toDF(f"node_{side}", f"terms_{side}", f"weights_{side}"), f"node_{side}")
    links = stored(both.mapInArrow(_similar(threshold), "root_a long, root_b long").distinct(), "links")
    discard(pairs, vectors)
    return links


def _unit(column: str) -> Column:
    """A number from 0 to 1 that depends on the value only."""
    return F.shiftrightunsigned(F.xxhash64(column), 11) / F.lit(float(1 << 53))


def components(links: DataFrame) -> DataFrame:
    """The connected components of ``links`` (two columns of ids): ``node``, ``root``, its smallest id.

    The smallest ids themselves have no row. Each pass ties the larger
    neighbours of a node to its smallest one, then the smaller neighbours, which
    ends in one star per component after about as many passes as the logarithm
    of its size.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    before = None
    while True:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("least"))
        stars = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        least = stars.groupBy("node").agg(F.min("root").alias("least"))
        smaller = stars.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = stored(smaller.union(least).distinct(), "stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 31))).first()
        if now == before:
            return stars
        before = now
