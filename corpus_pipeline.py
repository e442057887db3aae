"""From crawled documents to encoded training data.

Toxic documents go, then lines that many documents share, then near copies. What is left is mixed by source and encoded.
``run`` applies the stages in turn; each works on all that the one before it kept, which is stored in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barflow.llm.byte_bpe import ByteBpeFunctions
from barflow.llm.line_dedup import drop_repeated_lines
from barflow.llm.mixing import mix
from barflow.llm.queries import held_out, rank_file
from barflow.llm.simhash import group_near_duplicates
from barflow.llm.tables import pack, read_table, unpack, without
from barflow.llm.toxicity import train_on_labels
from barflow.session import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones finds more likely clean than toxic.

    One in five labelled documents is kept from training, so that the filter can be measured. Null and empty texts stay.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(F.col("doc_id")))
    return docs.filter(train_on_labels(docs, labels).score(docs["text"]) < 0.5)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that five or more of them share, except in the last one that has the line.

    ``n_chars`` follows the text. A document that loses no line stays as it was, null texts included.
    """
    rows = pack(docs, doc_id=docs["doc_id"], text=docs["text"])
    changed = drop_repeated_lines(rows, min_chars=40, min_docs=5)
    is_changed = F.col("n_dropped") > 0
    results = {"text": F.when(is_changed, F.col("kept")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        results["n_chars"] = F.when(is_changed, F.char_length("kept")).otherwise(F.col("row.n_chars"))
    return unpack(changed, **results).select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group whose SimHash fingerprints differ in three bits or fewer.

    Rows are told apart by doc_id and text, so a doc_id that repeats with another text loses only the copy. A row
    without doc_id comes before all others. Rows that repeat the document that stays in full stay too.
    """
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]))
    rows = pack(docs, doc_id=key, text=docs["text"])
    grouped = group_near_duplicates(rows, shingle_words=3, radius=3)
    return unpack(without(rows, grouped.filter("doc_id != component_id"), "doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: 150 % of all words, with sources weighted 5, 2, 1, repeating."""
    rows = mix(pack(docs, doc_id=docs["doc_id"], source=docs["source"], text=docs["text"]))
    return unpack(rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (packed, four bytes each), and whether they decode to the same text again."""
    encoded = docs.select("doc_id", "source", "text", ByteBpeFunctions(spark, rank_file()).round_trip(docs["text"]).alias("result"))
    return encoded.select(
        "doc_id",
        "source",
        F.col("result.ids").alias("token_ids"),
        F.expr("octet_length(result.ids) div 4").alias("n_tokens"),
        (F.col("result.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_copies),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing each result in the shared scratch folder."""
    stored, docs = scratch_path(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{stored}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
