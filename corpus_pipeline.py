"""Pipeline that turns raw documents into packed training sequences using the :mod:`tilth.llm` operators.

Each stage takes the Spark session, the previous stage's output and the corpus directory, which also contains the
labels and benchmark tables. Every stage except the last preserves its input columns, regardless of their names.
All stages process full texts without truncation and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from tilth.llm.corpus import Corpus
from tilth.llm.decontamination import drop_contaminated, split_items
from tilth.llm.packing import pack_documents
from tilth.llm.pii import redact_pii
from tilth.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from tilth.llm.simhash import drop_near_duplicates
from tilth.llm.tokens import get_tokenizer_path
from tilth.llm.toxicity import CATEGORY_CUES, drop_toxic, fit_toxicity
from tilth.storage.parquet import parquet_writer
from tilth.storage.scratch import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the corpus labels.

    Only the text is scored, so duplicate rows are kept or dropped together. Null text is treated as empty.
    """
    corpus = Corpus(spark, sf_dir)
    return drop_toxic(
        docs, fit_toxicity(corpus.documents(), corpus.labels(), cues=CATEGORY_CUES)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3).

    Null, empty and whitespace-only texts form one cluster. Duplicate rows are kept once, and null ids rank last.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null or empty texts and uncontaminated duplicates are kept."""
    return drop_contaminated(docs, split_items(Corpus(spark, sf_dir).benchmark()))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` if present. All rows are kept, and null text stays null."""
    redacted_df = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", coalesce(length("text"), col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning one row per document piece with its token ids.

    Every row is packed, including duplicates. Null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the corpus documents.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so losing an executor
    recomputes at most part of one stage. A stage's input checkpoint and scratch files are deleted as soon as its
    output is written.
    """
    docs = Corpus(spark, sf_dir).documents()
    previous_checkpoint_dir = None
    for stage_name, stage_fn in STAGES:
        checkpoint_dir = create_scratch_folder(spark, stage_name)
        with scratch_scope():
            result_df = stage_fn(spark, docs, sf_dir)
            parquet_writer(result_df).save(checkpoint_dir.path)
        if previous_checkpoint_dir:
            previous_checkpoint_dir.remove()
        docs = spark.read.schema(result_df.schema).parquet(checkpoint_dir.path)
        previous_checkpoint_dir = checkpoint_dir
    return docs
