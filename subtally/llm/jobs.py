"""The operators applied to a folder of tables: a function of ``(spark, tables_dir)`` for each job."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subtally.llm import (
    alignment,
    decontaminate,
    language,
    line_dedup,
    near_dedup,
    packing,
    quality,
    repeated_passages,
    token_records,
    toxicity,
    warc,
)
from subtally.llm.storage import read_table, stored
from subtally.session import fresh_dir

WORD_TOKENIZER, BYTE_TOKENIZER, PIECE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"
BROADCAST_PAIRS = 2_000_000


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer(WORD_TOKENIZER, tokenizer_dir), end_id=1)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with at most a tenth of its words changed."""
    return decontaminate.find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages as web archives and list the records read back from them."""
    pages = read_table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").cast("binary").alias("payload"))
    files = warc.write_archives(pages, fresh_dir(spark, "archives"))
    return warc.read_archives(spark, files).where("problem is null").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri")


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return line_dedup.dedup_lines(read_table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two of three folds of the labelled ones."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _fold(3) == 1
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "reliable")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def write_token_records(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token records and sum up what is read back."""
    path = fresh_dir(spark, "token-records")
    token_records.write_documents(read_table(spark, tables_dir, "documents"), path, _tokenizer(BYTE_TOKENIZER, tokenizer_dir), end_id=0)
    return token_records.read_documents(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The importance weight of every document, and whether the sample holds it."""
    model, weights = quality.fit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return weights.withColumn("kept", F.col("noisy_weight") >= F.lit(model.smallest))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from four of five folds of the labelled ones."""
    docs, held_out = read_table(spark, tables_dir, "documents"), _fold(5) == 0
    scores = toxicity.score(docs, toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words and more that an earlier one has too, as a checksum of the text left."""
    left = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def align_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual the matches are in all documents.

    ``n_best`` counts links to the most frequent partner of the second
    tokenizer's id, and ``count_sum`` adds up how often the linked ids are
    linked anywhere.
    """
    aligned = alignment.aligner(_tokenizer(BYTE_TOKENIZER, tokenizer_dir), _tokenizer(PIECE_TOKENIZER, tokenizer_dir))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in aligned(batches):
            sizes = [pa.array(np.diff(batch[name].offsets.to_numpy()).astype(np.int64)) for name in ("a_ids", "b_ids", "a_sizes")]
            codes = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in alignment.spelt_groups(batch)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(batch))), batch["doc_id"], *sizes, pa.array(codes, pa.string()), batch["pairs"], batch["links"]],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "links"])
            row += len(batch)
    texts = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = stored(texts.mapInArrow(summed, "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                                             "pairs array<long>, links array<int>"), "aligned")
    counts = stored(alignment.pair_counts(docs), "pair-counts")
    if counts.count() <= BROADCAST_PAIRS:  # otherwise they are joined by a shuffle
        counts = F.broadcast(counts)
    links = docs.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("one")).select("row", F.col("one.pairs").alias("pair"), "one.links")
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum("links").alias("n_links"), F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"),
        F.sum(F.col("links") * F.col("count")).alias("count_sum"))
    return docs.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_links", "n_best", "count_sum")], "groups_sha256")
