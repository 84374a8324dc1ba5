"""Read corpus tables from a directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """Reader for corpus tables stored as ``<name>.parquet`` under ``path``."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._table("documents")

    def labels(self) -> DataFrame:
        """Read the labels for a subset of documents: ``doc_id`` and the 0/1 flags ``quality`` and ``toxic``."""
        return self._table("labels")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items to exclude from training data: ``item_id`` and ``text``."""
        return self._table("benchmark")

    def pages(self) -> DataFrame:
        """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._table("pages")

    def embeddings(self) -> DataFrame:
        """Read the embeddings: ``vec_id`` and ``embedding``."""
        return self._table("embeddings")

    def conversations(self) -> DataFrame:
        """Read the conversation turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._table("conversations")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")
