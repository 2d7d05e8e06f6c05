"""The operators applied to stored tables: one function of (spark, table folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import bpe, fingerprints, language_id, licenses, line_dedup, mixing, packing, quality, simhash, token_ids, token_lengths, url_filter
from tillcast.session import written
from tillcast.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
MIN_LINE_CHARS = 1
MIN_LINE_DOCS = 10
HELD_OUT_PART, PARTS = 2, 4


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are ordinary prose, with the counts that decide it."""
    return quality.quality_measures(documents(spark, base_dir))


def find_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that carry a known licence notice."""
    return licenses.scan_licenses(documents(spark, base_dir))


def judge_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages to crawl or keep, by their address."""
    return url_filter.judge_urls(read_table(spark, base_dir, "pages"))


def mix_document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """A training mix: documents repeated so that small sources count for more, in random order.

    ``copy`` counts a document's copies from 1; it takes the place of a column of that name.
    """
    docs = documents(spark, base_dir)
    return mixing.mix_sources(docs.select([name for name in docs.columns if name.lower() != "copy"])).select("doc.*", "copy")


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the text that they decode to."""
    return token_digests(documents(spark, base_dir)).drop("ids")


def token_digests(docs: DataFrame) -> DataFrame:
    """doc_id, packed token ids, their number, and digests of the ids and of the decoded text."""
    vocabulary = bpe.read_vocabulary()
    coded = docs.select("doc_id", bpe.round_trip("text", vocabulary).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        "ids",
        bpe.n_tokens("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_tokens_by_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of the corpus at every context limit."""
    return token_lengths.context_totals(token_lengths.length_histogram(documents(spark, base_dir), bpe.read_vocabulary()))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    return simhash.near_duplicates(documents(spark, base_dir), SHINGLE_WORDS, MAX_BITS)


def drop_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses because many documents share them, and a digest of what stays."""
    found = line_dedup.drop_frequent_lines(documents(spark, base_dir), MIN_LINE_CHARS, MIN_LINE_DOCS)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def fingerprint_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy and to the next document's.

    The edited copy's second half is the beginning of the next document.
    """
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - half), F.substr("next_text", F.lit(1), half))
    pairs = fingerprints.with_next_document(documents(spark, base_dir)).withColumn("edited", edited)
    pairs = pairs.withColumn("edited_fingerprint", fingerprints.fingerprint("edited"))
    return pairs.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those with a label."""
    docs = documents(spark, base_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(PARTS)) == HELD_OUT_PART
    model = language_id.fit_languages(docs.where(~held_out), language_id.read_vocabulary())
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1,024, with a digest of each piece."""
    pieces = written(packing.token_pieces(documents(spark, base_dir), token_ids.read_vocabulary()), "packing")
    return packing.pack(pieces, "length").select(
        "piece.doc_id",
        (F.col("piece.start") + F.col("cut")).alias("start"),
        "length",
        packing.part_checksum(F.col("piece.checksums"), F.col("cut"), F.col("length")).alias("ids_crc32"),
        "piece.doc_tokens",
        "sequence_id",
        "offset",
    )
