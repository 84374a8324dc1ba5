"""Sample documents and helpers for testing the corpus operators. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.samples import make_dataframe
from tilth.llm.tokens import get_tokenizer_path
from tilth.schema import BIGINT, STRING, struct

DOCUMENT_SCHEMA = struct(doc_id=BIGINT, text=STRING)
WORD_BPE = get_tokenizer_path("word_bpe_49k.json")

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouü"]
# Output and temporary column names used by the operators, plus one name that requires quoting.
_CONFLICTING_COLUMNS = (
    "before bucket component_id digest fingerprint found ids key leaks length number offset p_toxic partition "
    "redacted rejected repeats root row rows score shard size slot spans start text_hash turn odd.name"
).split()


def generate_text(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank, very long and non-ASCII text, duplicate rows and ids, and null ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "Two WORDS"),
        (6, "ÄRGER İstanbul ΟΔΟΣ é \U0001f331 農場の水 \x00 a b"),
        (7, generate_text(7, 120_000)),
        (8, "x" * 70_000),
        (9, generate_text(9)),
        (9, generate_text(9)),
        (10, generate_text(10)),
        (10, generate_text(11)),
        (-(2**63), generate_text(12)),
        (None, generate_text(9)),
        (None, generate_text(13)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def get_corpus_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_column_by_id(corpus_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a corpus table into a dict keyed by the table's first column."""
    table = pq.read_table(Path(corpus_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def encode_texts(
    texts: list[str | None], tokenizer_path: str = WORD_BPE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sort_and_validate_pieces(pieces: list, sequence_tokens: int) -> list:
    """Sort pieces by position and assert that they fill the sequences from position 0 with no gaps or overlaps."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_tokens)
        assert 0 < piece.length <= sequence_tokens - piece.offset
        position += piece.length
    return pieces
