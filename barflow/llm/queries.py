"""Each training-data operator over the stored ``documents`` or ``pages`` table, one result row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barflow.llm.bpe import BpeFunctions
from barflow.llm.byte_bpe import ByteBpeFunctions
from barflow.llm.exact_dedup import group_copies
from barflow.llm.html_text import extract_text
from barflow.llm.line_dedup import drop_repeated_lines
from barflow.llm.mixing import mix
from barflow.llm.sharding import assign_shards
from barflow.llm.simhash import group_near_duplicates
from barflow.llm.tables import read_table
from barflow.llm.toxicity import score_documents, train_on_labels
from barflow.llm.warc import read_archives, write_archives
from barflow.llm.whitening import fit_whitening
from barflow.session import scratch_path


def rank_file(folder: str | None = None) -> str:
    """The vocabulary's rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both."""
    bpe = ByteBpeFunctions(spark, rank_file())
    encoded = read_table(spark, folder, "documents").select("doc_id", bpe.round_trip(F.col("text")).alias("result"))
    return encoded.select("doc_id", "result.*").select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def definition_file(folder: str | None = None) -> str:
    """The vocabulary's tokenizer definition in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents_by_definition(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text with all that the tokenizer definition says, added tokens included, and decode the ids again."""
    with open(definition_file(), encoding="utf-8") as definition:
        bpe = BpeFunctions(spark, definition.read())
    encoded = read_table(spark, folder, "documents").select("doc_id", bpe.round_trip(F.col("text")).alias("result"))
    return encoded.select("doc_id", "result.*").select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150 % of all words takes from each document, with sources weighted 5, 2, 1, repeating."""
    mixed = mix(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        "source_size",
        "target",
        (F.col("mix_size") * F.col("copies")).alias("taken"),
    )


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each document, among those with equal texts."""
    return group_copies(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 24 shards of near-equal bytes, copies of a text together."""
    return assign_shards(read_table(spark, folder, "documents"), shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies that it belongs to."""
    grouped = group_near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, radius=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select("doc_id", digits.alias("fingerprint"), "component_id")


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines of 40 characters or more that five or more documents share."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents, min_chars=40, min_docs=5).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives in the shared scratch folder and list the records that are read back."""
    pages, archives = read_table(spark, folder, "pages"), scratch_path(spark, "archives") + "/warc"
    write_archives(pages, archives, min_revisit_bytes=0)
    records = read_archives(spark, archives, with_payload=False).filter("problem is null")
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("record_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page as plain text."""
    texts = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure a model on: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that learns from the labelled documents that aren't held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    scored = score_documents(documents, train_on_labels(documents, labels))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding without missing entries, a row each.

    Entries are rounded down to 64ths. Embeddings that are null or hold null, infinite or undefined entries are left out.
    """
    rows = read_table(spark, folder, "embeddings")
    broken = F.exists("embedding", lambda entry: entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf")))
    fixed = F.transform("embedding", lambda entry: F.floor(entry.cast("double") * 64).cast("long") + 1_000_000)
    rows = rows.filter(~F.coalesce(broken, F.lit(True))).select("vec_id", fixed.alias("fixed"))
    whitening = fit_whitening(rows.select("fixed"), most=32)
    if whitening is None:
        schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return rows.select("vec_id").limit(0).join(spark.createDataFrame([], schema))
    found = rows.select("vec_id", whitening.apply(F.col("fixed")).alias("found")).filter("found is not null")
    shares = F.array(*map(F.lit, whitening.explained)).cast("array<double>")
    return found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(shares, "place").alias("explained"),
        F.lit(whitening.identity_error).alias("identity_error"),
    )
