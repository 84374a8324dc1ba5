"""Sequence packing: concatenate the tokens of all documents and split them into fixed-length training sequences.

The first pass tokenizes each partition and stages the token ids with their partition-local offsets. A prefix sum over
the partition totals gives each document's offset in a global token stream, which the second pass splits at sequence
boundaries. No tokens are shuffled. Offsets are stored with the ids, so task retries cannot shift them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    substring,
    transform,
)
from pyspark.sql.types import BinaryType

from tilth.llm.arrays import lengths_to_offsets
from tilth.llm.texts import TextBatches, annotate
from tilth.llm.tokens import ID_BYTES, load_encoder, pack_ids, read_tokenizer_definition
from tilth.schema import BIGINT, INT, struct
from tilth.storage.scratch import stage

SEQUENCE_TOKENS = 4096

_TOKENIZED_SCHEMA = struct(
    ids=BinaryType(), doc_tokens=BIGINT, partition=INT, before=BIGINT
)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per segment.

    The columns are ``doc_id``, ``start`` (the token offset within the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (within the sequence) and ``ids`` (little-endian uint32 token ids). Sequences
    are numbered from 0, and all but the last are full. Documents are packed in input order.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only ``end_id``,
    and a long text spans as many sequences as it needs. Other columns are ignored.

    Args:
        docs: The documents to pack.
        tokenizer: The path of a ``tokenizers`` JSON file.
        end_id: The end-of-document token id, appended to each document and included in its token count.
        sequence_tokens: The sequence length in tokens.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenized = stage(
        _tokenize(docs, read_tokenizer_definition(tokenizer), end_id), "tokens"
    )
    positioned = tokenized.join(broadcast(_partition_offsets(tokenized)), "partition")
    positioned = positioned.select(
        "doc_id", "ids", "doc_tokens", (col("base") + col("before")).alias("position")
    )

    sequence_ids = expr(
        f"sequence(position div {sequence_tokens}, (position + doc_tokens - 1) div {sequence_tokens})"
    )
    segments = positioned.withColumn("sequence_id", explode(sequence_ids))
    sequence_start = col("sequence_id") * sequence_tokens
    segment_start = greatest("position", sequence_start)
    length = (
        least(col("position") + col("doc_tokens"), sequence_start + sequence_tokens)
        - segment_start
    )
    doc_offset = segment_start - col("position")
    return segments.select(
        "doc_id",
        doc_offset.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        substring(
            "ids",
            (doc_offset * ID_BYTES + 1).cast("int"),
            (length * ID_BYTES).cast("int"),
        ).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``tokens`` (excluding padding), padded ``ids`` and ``boundaries``.

    The boundaries give each segment's ``offset``, ``length``, ``doc_id`` and ``start``, for attention masks. Segments
    are grouped by sequence, so no group holds more than ``sequence_tokens`` ids.
    """
    sorted_segments = array_sort(
        collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_segments.alias("pieces")
    )
    ids = aggregate(
        "pieces", lit(b""), lambda acc, segment: concat(acc, segment["ids"])
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        rpad(ids, sequence_tokens * ID_BYTES, lit(pack_ids([pad_id]))).alias("ids"),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    def tokenize_batches(batches: TextBatches) -> Iterator[list]:
        encode = load_encoder(definition)
        end_token = pack_ids([end_id])
        partition_id = TaskContext.get().partitionId()
        token_count = 0
        for texts in batches:
            ids = [encode(text) + end_token for text in texts]
            offsets = token_count + lengths_to_offsets(
                [len(packed) // ID_BYTES for packed in ids]
            )
            yield [ids, np.diff(offsets), [partition_id] * len(ids), offsets[:-1]]
            token_count = offsets[-1]

    return annotate(
        docs.select("doc_id", "text"), _TOKENIZED_SCHEMA, tokenize_batches
    ).drop("text")


def _partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Return the global token offset (``base``) of each ``partition``, as one small row per tokenization task."""
    totals = (
        tokenized.groupBy("partition")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .toArrow()
        .sort_by("partition")
    )
    base_offsets = lengths_to_offsets(totals["tokens"].to_numpy())[:-1]
    return tokenized.sparkSession.createDataFrame(
        pa.table({"partition": totals["partition"], "base": base_offsets})
    )
