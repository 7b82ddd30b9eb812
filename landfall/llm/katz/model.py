"""Model storage: word counts, one partitioned table per n-gram order, and a metadata file.

The table for order n is stored under `order=n/shard=s/`. Each row has the ids `previous_1`,
`previous_2`, ... and `word`, plus `count` and `log_prob`. The first row of each context in a shard
also has the context's `log_backoff`. Logarithms are base 10. The ids use BYTE_STREAM_SPLIT
encoding, which Spark SQL can only read with `spark.sql.parquet.enableVectorizedReader` disabled.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from landfall.errors import MissingSourceError
from landfall.llm.arrays import find_run_starts
from landfall.llm.katz.sorting import search
from landfall.llm.katz.tokens import FrequentWords
from landfall.llm.storage import new_file, open_file
from landfall.sources import paths

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class Table:
    """The n-gram table for one order. `cuts` holds the lower bound of each shard after the first."""

    folder: str
    cuts: np.ndarray

    @property
    def order(self) -> int:
        return len(self.cuts)

    @property
    def shards(self) -> int:
        return self.cuts.shape[1] + 1

    def write(
        self, shard: int, ngrams: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> None:
        ids = dict(zip(self._id_columns(), ngrams, strict=True))
        with new_file(self._file(shard)) as stream:
            pq.write_table(
                pa.table(ids | columns),
                stream,
                compression="zstd",
                write_statistics=False,
                use_dictionary=list(columns),
                column_encoding=dict.fromkeys(ids, "BYTE_STREAM_SPLIT"),
            )

    def read(self, shard: int, *columns: str) -> tuple[np.ndarray, ...]:
        """Read a shard's sorted n-grams and the requested columns, with nulls dropped."""
        with open_file(self._file(shard)) as file:
            arrow_table = pq.ParquetFile(file).read(
                [*self._id_columns(), *columns], use_threads=False
            )
        ngrams = np.array([arrow_table[name].to_numpy() for name in self._id_columns()])
        return ngrams, *(arrow_table[name].drop_null().to_numpy() for name in columns)

    def _id_columns(self) -> list[str]:
        return [*(f"previous_{distance}" for distance in range(1, self.order)), "word"]

    def _file(self, shard: int) -> str:
        return f"{self.folder}/order={self.order}/shard={shard}/ngrams.parquet"


class ShardReader:
    """Looks up n-grams in a table, caching the most recently read shard."""

    def __init__(self, table: Table):
        self._table, self._shard = table, None

    def look_up(self, shard: int, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log probability of each n-gram and the indices of the unseen ones.

        Unseen n-grams get their context's log backoff weight instead, or 0 if it is also unseen.
        """
        if shard != self._shard:
            self._shard, self._content = shard, self._table.read(
                shard, "log_prob", "log_backoff"
            )
        stored_ngrams, log_probs, log_backoffs = self._content
        positions, is_seen = search(stored_ngrams, ngrams)
        log_scores = log_probs.take(positions, mode="clip")
        unseen_indices = np.flatnonzero(~is_seen)
        log_scores[unseen_indices] = 0
        if len(unseen_indices):
            # If the context is stored, one of its n-grams is adjacent to the insertion point.
            context_starts = find_run_starts(stored_ngrams[:-1])
            for neighbors in (positions[unseen_indices] - 1, positions[unseen_indices]):
                neighbors = neighbors.clip(0, len(log_probs) - 1)
                context_matches = (
                    stored_ngrams[:-1, neighbors] == ngrams[:-1, unseen_indices]
                ).all(axis=0)
                context_indices = (
                    context_starts.searchsorted(
                        neighbors[context_matches], side="right"
                    )
                    - 1
                )
                log_scores[unseen_indices[context_matches]] = log_backoffs[
                    context_indices
                ]
        return log_scores, unseen_indices


@dataclass(frozen=True)
class KatzModel:
    """A model trained on `tokens` tokens, `words` of them distinct. `tables` is sorted by order."""

    folder: str
    tokens: int
    words: int
    frequent_count: int
    tables: tuple[Table, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "KatzModel":
        model_dir = paths.qualify_path(spark, model_dir)
        metadata_json = paths.Notes(spark, model_dir).read(_METADATA_FILE)
        if metadata_json is None:
            raise MissingSourceError(f"{model_dir} holds no finished language model")
        metadata = json.loads(metadata_json)
        tables = tuple(
            Table(model_dir, np.array(bounds, np.int64))
            for bounds in metadata.pop("cuts")
        )
        return cls(model_dir, **metadata, tables=tables)

    def publish(self, spark: SparkSession) -> None:
        """Write the metadata file, which is required to load the model."""
        counts = {
            "tokens": self.tokens,
            "words": self.words,
            "frequent_count": self.frequent_count,
        }
        metadata = counts | {"cuts": [table.cuts.tolist() for table in self.tables]}
        paths.Notes(spark, self.folder).create(_METADATA_FILE, json.dumps(metadata))

    def word_counts(self, spark: SparkSession) -> DataFrame:
        return read_word_counts(spark, self.folder)

    def broadcast_frequent_words(self, spark: SparkSession) -> Broadcast:
        """Broadcast the `FrequentWords` arrays for words seen at least `frequent_count` times."""
        frequent_words = (
            self.word_counts(spark).filter(f"count >= {self.frequent_count}").toArrow()
        )
        fingerprints, counts = (
            column.to_numpy()
            for column in frequent_words.sort_by("fingerprint").columns
        )
        ranks = np.argsort(-counts, kind="stable").argsort().astype(np.int32) + 1
        return spark.sparkContext.broadcast(
            tuple(FrequentWords(fingerprints, ranks, counts))
        )


def get_word_counts_path(model_dir: str) -> str:
    return f"{model_dir}/words"


def read_word_counts(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the `count` of each training token, keyed by `fingerprint`."""
    reader = spark.read.schema("fingerprint long, count long")
    return reader.parquet(paths.escape_glob(get_word_counts_path(model_dir)))
