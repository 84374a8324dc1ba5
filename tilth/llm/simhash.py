"""Near-duplicate detection with SimHash: texts that share most shingles have fingerprints close in Hamming distance.

Fingerprints are deduplicated before comparison, then bucketed so that every pair within the radius shares a bucket.
Each bucket is searched by :mod:`tilth.llm.hamming`, and the task emits only a spanning forest of the matching pairs.
The result is exact for the given radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tilth.llm.arrays import find_run_bounds
from tilth.llm.components import connected_components
from tilth.llm.hamming import unpack_bits, find_group_leaders, pack_bits
from tilth.llm.joins import attach
from tilth.llm.texts import TextBatches, annotate
from tilth.schema import BIGINT, struct
from tilth.storage.scratch import stage

SHINGLE_WORDS = 3
RADIUS = 3
BUCKET_ROWS = 8192

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 14
_BUCKET_COLUMNS = ["mask", "key"]


def compute_fingerprints(
    texts: Sequence[bytes], shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute the unsigned fingerprint of each UTF-8 text, as defined in :func:`with_fingerprint`."""
    majority_bits = np.zeros((len(texts), 64), dtype=bool)
    for row, text in enumerate(texts):
        words = text.lower().split()
        width = min(shingle_words, len(words))
        num_shingles = len(words) - width + 1 if words else 0
        shingles = map(
            b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64, num_shingles
        )
        bit_counts = np.zeros(64, dtype=np.int64)
        for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
            bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
                axis=0, dtype=np.uint16
            )
        majority_bits[row] = 2 * bit_counts > num_shingles
    return pack_bits(majority_bits)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, the text's 64-bit SimHash stored as a long.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``shingle_words`` consecutive words, or
    all words of a shorter text, joined by spaces. A bit is set if it is set in the XXH64 of more than half of the
    shingles, including duplicates. Null text and text without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(batches: TextBatches) -> Iterator[list[np.ndarray]]:
        return (
            [compute_fingerprints(texts, shingle_words).view(np.int64)]
            for texts in batches
        )

    return annotate(docs, struct(fingerprint=BIGINT), fingerprint_batches)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, including duplicate rows.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Null and empty texts are linked like any other. Rows with a null id are
    included, and a component with only null ids gets a null ``component_id``. Other columns are ignored.
    ``bucket_rows`` limits the number of fingerprints compared at once and does not affect the result.
    """
    fingerprinted = with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    members = stage(_with_root(fingerprinted, radius, bucket_rows), "members")
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("members")
    )
    return attach(members, stage(groups, "groups"), "root", "members").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving the input columns.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash of the text;
    if both match, an arbitrary row is kept.

    The texts are shuffled once, for a hash join against the retained ids. They are sorted only if some rows have
    the same id and text, to deduplicate those before the shuffle.
    """
    key_exprs = {
        "anonymous": col("doc_id").isNull(),
        "number": coalesce(col("doc_id"), lit(0)),
        "text_hash": xxhash64("text"),
    }
    key_cols = [expr.alias(name) for name, expr in key_exprs.items()]
    fingerprinted = with_fingerprint(
        docs.select(*key_cols, "text"), shingle_words
    ).drop("text")
    members = (
        _with_root(fingerprinted, radius, bucket_rows)
        .groupBy("root", *key_exprs)
        .count()
    )
    retained = members.groupBy("root").agg(
        F.min(F.struct(*key_exprs)).alias("row"), F.max("count").alias("repeats")
    )
    retained = stage(retained.select("row.*", "repeats"), "firsts")

    keyed_docs = docs.select(*key_cols, F.struct("*").alias("row"))
    if retained.where(col("repeats") > 1).count():
        keyed_docs = keyed_docs.dropDuplicates(list(key_exprs))
    return keyed_docs.join(
        retained.hint("shuffle_hash"), list(key_exprs), "left_semi"
    ).select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges (``fingerprint``, ``leader``) between distinct fingerprints.

    The edges produce the same connected components as linking every pair within ``radius``.
    """
    if not 0 <= radius <= 16:
        raise ValueError("the radius must lie between 0 and 16 bits")

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, bounds in _iter_complete_buckets(batches):
            leaders = values[find_group_leaders(values.view(np.uint64), bounds, radius)]
            is_non_leader = leaders != values
            yield pa.record_batch(
                {"fingerprint": values[is_non_leader], "leader": leaders[is_non_leader]}
            )

    buckets = _buckets(
        fingerprints.select("fingerprint"), radius, max(bucket_rows, 1 << radius)
    )
    ordered = buckets.repartition(*_BUCKET_COLUMNS).sortWithinPartitions(
        *_BUCKET_COLUMNS
    )
    return ordered.mapInArrow(find_edges, struct(fingerprint=BIGINT, leader=BIGINT))


def _with_root(fingerprinted: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Add ``root``, the representative fingerprint of the row's connected component."""
    df = stage(fingerprinted, "fingerprints")
    distinct = stage(
        df.groupBy("fingerprint").agg(count("*").alias("copies")), "fingerprints"
    )
    roots = connected_components(link_fingerprints(distinct, radius, bucket_rows)).toDF(
        "fingerprint", "root"
    )
    with_roots = attach(
        df,
        stage(distinct.join(roots, "fingerprint", "left"), "roots"),
        "fingerprint",
        "copies",
    )
    return with_roots.select(*df.columns, coalesce("root", "fingerprint").alias("root"))


def _buckets(fingerprints: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Assign fingerprints to buckets of at most ``bucket_rows`` so that every pair within ``radius`` shares a bucket.

    The result has ``mask``, ``key`` and ``fingerprint``. A bucket holds fingerprints that match on its masked bits.
    If the other bits are divided into ``radius + 1`` bands, a pair within the radius also matches on one whole band.
    Oversized buckets are therefore recursively split once per band, and no pair is missed regardless of skew.
    """
    completed = []
    pending = _refine_buckets(fingerprints.withColumn("masks", _initial_masks(radius)))
    while True:
        bucket_stats = pending.groupBy(*_BUCKET_COLUMNS).agg(
            count("*").alias("rows"),
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
        )
        oversized = bucket_stats.where(col("rows") > bucket_rows)
        oversized = oversized.select(
            F.struct(*_BUCKET_COLUMNS).alias("bucket"),
            "rows",
            _refined_masks(radius).alias("masks"),
        )
        oversized = stage(oversized, "buckets")
        if not oversized.count():
            break
        with_masks = stage(
            attach(
                pending.withColumn("bucket", F.struct(*_BUCKET_COLUMNS)),
                oversized,
                "bucket",
                "rows",
            ),
            "buckets",
        )
        completed.append(
            with_masks.where(col("masks").isNull()).select(*pending.columns)
        )
        pending = stage(_refine_buckets(with_masks).distinct(), "buckets")
    for df in completed:
        pending = pending.union(df)
    return pending


def _initial_masks(radius: int) -> Column:
    bands = np.arange(64) % (radius + 1) == np.arange(radius + 1)[:, None]
    return array(
        *[lit(mask).cast("long") for mask in pack_bits(bands).view(np.int64).tolist()]
    )


def _refined_masks(radius: int) -> Column:
    """Build ``radius + 1`` masks, each combining a bucket's constant bits with one band of its ``varying`` bits."""
    single_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    varying_bits = F.filter(
        single_bits, lambda bit: col("varying").bitwiseAND(bit) != 0
    )

    def build_mask(band: int) -> Column:
        band_bits = F.filter(
            varying_bits, lambda _, position: position % (radius + 1) == band
        )
        return aggregate(
            band_bits, bitwise_not("varying"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(radius + 1)))


def _refine_buckets(df: DataFrame) -> DataFrame:
    exploded = df.select(explode("masks").alias("mask"), "fingerprint")
    return exploded.select(
        "mask", col("fingerprint").bitwiseAND(col("mask")).alias("key"), "fingerprint"
    )


def _iter_complete_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket boundaries from rows sorted by bucket.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    remainder = np.empty((3, 0), dtype=np.int64)
    for batch in filter(len, batches):
        rows = np.concatenate(
            [remainder, [column.to_numpy() for column in batch.columns]], axis=1
        )
        masks, keys, values = rows
        bounds = find_run_bounds(masks, keys)[:-1]
        yield values[: bounds[-1]], bounds
        remainder = rows[:, bounds[-1] :]
    yield remainder[2], np.array([0, remainder.shape[1]])
