"""The corpus operators as named queries over a folder of tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import decontamination, language_model, licences, mixing, packing, personal_data, quality, repeats, simhash, tokens, warc
from ridelens.sources.tables import read_table
from ridelens.sources.workspace import job_dir

DOCUMENTS = "documents"


def _sha256_of(parts) -> F.Column:
    return F.sha2(F.concat_ws(",", parts), 256)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 2,048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.count_tokens(read_table(spark, folder, DOCUMENTS), vocabulary)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprints of 4-word shingles, linked at 4 bits or fewer."""
    groups = simhash.near_duplicates(read_table(spark, folder, DOCUMENTS), shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    judged = quality.judge(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mixture of the sources by weight takes."""
    chosen = mixing.copies(read_table(spark, folder, DOCUMENTS))
    return chosen.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places by kind."""
    found = personal_data.with_personal_data(read_table(spark, folder, DOCUMENTS))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select("doc.doc_id", *map(of, personal_data.BASE_KINDS), _sha256_of(F.transform(base, place)).alias("base_sha256"),
                        F.concat_ws(",", F.transform("spans", place)).alias("spans"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a 10-word window of a benchmark item."""
    found = decontamination.find_contamination(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, "benchmark"), n=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        _sha256_of("item_ids").alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: its payload's size, digest and place."""
    pages = read_table(spark, folder, "pages")
    index = warc.write_archives(pages, f"{job_dir(spark, 'archives', folder)}/{uuid.uuid4().hex}")
    kind = pages.schema["page_id"].dataType
    return warc.read_records(index).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without byte strings of 200 that occur elsewhere."""
    cut = repeats.remove_repeats(read_table(spark, folder, DOCUMENTS), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a backoff model learned from four fifths of them."""
    training = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    return language_model.score(read_table(spark, folder, DOCUMENTS), training)


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states, by name, and the highest likeness to a template."""
    found = licences.find_licences(read_table(spark, folder, DOCUMENTS))
    return found.select("doc_id", F.size("licences").cast("long").alias("n_licences"),
                        F.concat_ws(",", "licences.name").alias("licences"), F.array_max("licences.likeness").alias("likeness"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens, in as few sequences as best fit needs."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read_table(spark, folder, DOCUMENTS), vocabulary, capacity=4096, end_id=1)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.place(pieces, capacity=4096)
