"""Store a corpus as a single stream of token ids, in grammar-compressed shards that support random access.

A store is a directory with two Parquet tables:

- `shards` has one row per shard, holding complete documents in id order. `part` is the partition that wrote it and
  `offset` is its token offset within that partition. `doc_ids` and `doc_tokens` list its documents and their lengths.
  `terminals`, `lefts`, `rights`, `lengths` and `sequence` hold its grammar, with the arrays packed by `pack_integers`.
- `parts` has each partition's start offset in the stream. It is written last, so a store without it is incomplete.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.llm.batches import to_binary_array, map_partitions, iter_slices
from quotemill.llm.grammar import Grammar, pack_integers, unpack_integers
from quotemill.llm.rows import document_id
from quotemill.llm.tokenizing import encoder_for
from quotemill.llm.words import counts_to_offsets

SHARD_TOKENS = 1 << 19

# Tokenizing uncached words dominates write time, so each worker uses a 170 MB cache.
_REMEMBERED_PIECES = 1 << 21
_ARRAY_COLUMNS = ("lefts", "rights", "lengths", "sequence")
_SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, first_id long, last_id long, doc_ids array<long>, doc_tokens array<long>, "
    "terminals int, lefts binary, rights binary, lengths binary, sequence binary"
)
_PART_SCHEMA = "part int, part_start long"
# Rows are large, so the writer must check its buffer size after every row. Row groups are kept small for lookups.
_WRITER_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TokenStore:
    """A sharded token store. Reads return ids as binary `token_bytes`: little-endian unsigned 32-bit integers."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str | Path,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
        cut_at_spaces: bool = True,
    ) -> "TokenStore":
        """Tokenize each text in full, append `end_id`, and write in ascending `doc_id` order. The store must be new.

        Documents never span shards, so a very long text produces an oversized shard. `cut_at_spaces` is passed to
        `Encoder`. A null or empty text is stored as just `end_id`. Every row is stored: null ids sort first, and
        duplicate ids are ordered by text hash. Other columns are ignored, and empty input produces an empty store.
        """
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

        def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
            for batch in iter_slices(batches, "text"):
                token_ids, offsets = encoder_for(
                    tokenizer_json, cut_at_spaces, _REMEMBERED_PIECES
                ).encode(batch["text"])
                yield batch["doc_id"], np.diff(offsets) + 1, np.insert(
                    token_ids, offsets[1:], end_id
                )

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            offset = 0
            for doc_ids, doc_lengths, token_ids in _regroup_into_shards(
                encode_batches(batches), shard_tokens
            ):
                row = {
                    "part": TaskContext.get().partitionId(),
                    "offset": offset,
                    **_build_shard_row(doc_ids, doc_lengths, token_ids),
                }
                yield {name: [value] for name, value in row.items()}
                offset += len(token_ids)

        ordered = documents.select(document_id(), "text").orderBy(
            "doc_id", F.xxhash64("text")
        )
        map_partitions(ordered, build_shards, _SHARD_SCHEMA).write.options(
            **_WRITER_OPTIONS
        ).parquet(f"{self.folder}/shards")

        # The unpartitioned window sees only one row per write task, regardless of corpus size.
        part_sizes = (
            self._read("shards", _SHARD_SCHEMA)
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        preceding_window = Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1
        )
        part_starts = part_sizes.select(
            "part",
            F.zeroifnull(F.sum("n_tokens").over(preceding_window)).alias("part_start"),
        )
        part_starts.write.parquet(f"{self.folder}/parts")
        return self

    def shards(self) -> DataFrame:
        """Return the stored shards, each with its `start` offset in the stream."""
        joined = self._read("shards", _SHARD_SCHEMA).join(
            F.broadcast(self._read("parts", _PART_SCHEMA)), "part"
        )
        return joined.withColumn("start", F.col("part_start") + F.col("offset")).drop(
            "part", "part_start", "offset"
        )

    def documents(self, between: tuple[int, int] | None = None) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `token_bytes` for all documents, or for an inclusive id range."""
        shards = self.shards()
        if between:
            shards = shards.filter(
                (F.col("last_id") >= between[0]) & (F.col("first_id") <= between[1])
            )

        def read_shard(shard: dict, grammar: Grammar) -> dict:
            doc_ids = shard["doc_ids"]
            start = 0
            end = len(shard["doc_ids"])
            if between:
                start = sum(doc_id is None or doc_id < between[0] for doc_id in doc_ids)
                end = max(
                    start,
                    sum(doc_id is None or doc_id <= between[1] for doc_id in doc_ids),
                )
            offsets = counts_to_offsets(shard["doc_tokens"])[start : end + 1]
            return {
                "doc_id": doc_ids[start:end],
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_bytes": to_binary_array(
                    grammar.expand(offsets[0], offsets[-1]), 4 * (offsets - offsets[0])
                ),
            }

        return _map_shards(
            shards,
            read_shard,
            "doc_id long, start long, n_tokens long, token_bytes binary",
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in `[start, stop)`, as one row of `start` and `token_bytes` per overlapping shard."""

        def read_shard(shard: dict, grammar: Grammar) -> dict:
            token_ids = grammar.expand(start - shard["start"], stop - shard["start"])
            return {
                "start": [max(start, shard["start"])],
                "token_bytes": [token_ids.tobytes()],
            }

        overlapping_shards = self.shards().filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        return _map_shards(
            overlapping_shards, read_shard, "start long, token_bytes binary"
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")


def _regroup_into_shards(
    encoded_batches: Iterator[EncodedBatch], shard_tokens: int
) -> Iterator[EncodedBatch]:
    """Regroup batches of (document ids, document lengths, token ids) into shards."""
    doc_ids = pa.array([], pa.int64())
    doc_lengths = np.empty(0, np.int64)
    token_ids = np.empty(0, np.int32)
    for batch_doc_ids, batch_doc_lengths, batch_token_ids in encoded_batches:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        doc_lengths = np.append(doc_lengths, batch_doc_lengths)
        token_ids = np.append(token_ids, batch_token_ids)
        while len(token_ids) >= shard_tokens:
            offsets = counts_to_offsets(doc_lengths)
            num_docs = int(np.searchsorted(offsets, shard_tokens))
            yield doc_ids[:num_docs], doc_lengths[:num_docs], token_ids[
                : offsets[num_docs]
            ]
            doc_ids = doc_ids[num_docs:]
            doc_lengths = doc_lengths[num_docs:]
            token_ids = token_ids[offsets[num_docs] :]
    if len(token_ids):
        yield doc_ids, doc_lengths, token_ids


def _build_shard_row(
    doc_ids: pa.Array, doc_lengths: np.ndarray, token_ids: np.ndarray
) -> dict:
    grammar = Grammar.of(token_ids)
    return {
        "n_tokens": len(token_ids),
        "first_id": pc.min(doc_ids).as_py(),
        "last_id": pc.max(doc_ids).as_py(),
        "doc_ids": doc_ids.to_pylist(),
        "doc_tokens": doc_lengths,
        "terminals": grammar.terminals,
        **{name: pack_integers(getattr(grammar, name)) for name in _ARRAY_COLUMNS},
    }


def _map_shards(
    shards: DataFrame, read_shard: Callable[[dict, Grammar], dict], schema: str
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in iter_slices(batches, "sequence"):
            for shard in batch.to_pylist():
                yield read_shard(
                    shard,
                    Grammar(
                        shard["terminals"],
                        *(unpack_integers(shard[name]) for name in _ARRAY_COLUMNS),
                    ),
                )

    return map_partitions(shards, read_partition, schema)
