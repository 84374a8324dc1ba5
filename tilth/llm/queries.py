"""Predefined queries over a :class:`~tilth.llm.corpus.Corpus` directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
    transform,
)

from tilth.llm.corpus import Corpus
from tilth.llm.decontamination import find_leaks, split_items
from tilth.llm.neighbours import build_index, nearest_neighbours
from tilth.llm.packing import pack_documents
from tilth.llm.pii import find_pii
from tilth.llm.quality import fit_quality, score_quality
from tilth.llm.sharding import assign_shards, link_duplicates, with_size_and_digest
from tilth.llm.simhash import near_duplicate_groups
from tilth.llm.texts import encode_utf8
from tilth.llm.tokens import get_tokenizer_path
from tilth.llm.toxicity import CATEGORY_CUES, fit_toxicity, score_toxicity
from tilth.llm.warc import read_warc, write_warc
from tilth.storage.scratch import create_scratch_folder, stage

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# PII types that can be detected by format alone, without a context keyword.
_BASE_KINDS = ("email", "ip", "card", "phone")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the ids are held out of training to measure accuracy."""
    corpus = Corpus(spark, data_dir)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    network = fit_quality(corpus.documents(), corpus.labels().where(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    scored = score_quality(corpus.documents(), network)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    groups = near_duplicate_groups(Corpus(spark, data_dir).documents())
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating exact duplicates."""
    doc_stats = with_size_and_digest(Corpus(spark, data_dir).documents())
    doc_stats = stage(
        doc_stats.select(
            "doc_id", "size", crc32(encode_utf8()).alias("text_crc32"), "digest"
        ),
        "digests",
    )
    sharded = assign_shards(
        doc_stats.drop("digest"), link_duplicates(doc_stats, "digest"), shards=16
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC files, read them back, and return metadata for each verified record."""
    records = read_warc(
        write_warc(
            Corpus(spark, data_dir).pages(), create_scratch_folder(spark, "warc").path
        )
    )
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the per-category probabilities it is based on."""
    corpus = Corpus(spark, data_dir)
    model = fit_toxicity(corpus.documents(), corpus.labels(), cues=CATEGORY_CUES)
    prob_cols = [f"p_{category}" for category in model.categories]
    return score_toxicity(corpus.documents(), model).select(
        "doc_id", col("rejected").alias("toxic"), *prob_cols
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document and list the matched items with their question and answer overlap."""
    corpus = Corpus(spark, data_dir)
    with_leaks = find_leaks(
        corpus.documents().select("doc_id", "text"), split_items(corpus.benchmark())
    )
    return with_leaks.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those that need no context keyword."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_pii(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_KINDS
        ],
        sha2(format_spans(filter_spans(*_BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        Corpus(spark, data_dir).documents(),
        get_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = Corpus(spark, data_dir).embeddings()
    return nearest_neighbours(
        build_index(vectors), vectors.where(col("vec_id") % 50 == 0), k=5
    )
