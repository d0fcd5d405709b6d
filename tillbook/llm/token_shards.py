"""Store a tokenised corpus as wavelet-matrix shards that support reads, counts and searches.

A corpus directory contains ``shards/`` (see ``wavelet`` for the format) and a Parquet ``manifest``
that lists the shards in order. Only files in the manifest are read, and Spark commits it last, so
orphan files from failed or retried tasks are harmless. Executors access files via ``pyarrow.fs``.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_batches,
    iter_rows,
    iter_slices,
)
from tillbook.llm.documents import document_id, sanitize_text
from tillbook.llm.tokens import Encoder, pack_token_ids, broadcast_encoder
from tillbook.llm.wavelet import Shard, serialize_shard
from tillbook.llm.words import find_run_starts
from tillbook.operators.ranking import with_chunked_prefix_sums
from tillbook.scratch import stage
from tillbook.sources.files import Folder

_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"

# Bin size, in tokens, that turns the range join between positions and shards into an equi-join.
_CELL_TOKENS = 2**20


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[tuple[np.ndarray, list, np.ndarray]]:
    """Yield the token ids, document ids and document offsets of each shard."""
    chunks, doc_ids, offsets = [], [], [0]
    for batch in batches:
        for rows in iter_slices(batch["text"], min(SLICE_BYTES, shard_tokens)):
            token_ids, chunk_offsets = encoder.encode(batch["text"][rows], end_id)
            chunks.append(token_ids)
            doc_ids += batch["doc_id"][rows].to_pylist()
            offsets += (offsets[-1] + chunk_offsets[1:]).tolist()
            if offsets[-1] >= shard_tokens:
                yield np.concatenate(chunks), doc_ids, np.array(offsets)
                chunks, doc_ids, offsets = [], [], [0]
    if chunks:
        yield np.concatenate(chunks), doc_ids, np.array(offsets)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 2,
    shard_tokens: int = 2**22,
) -> "TokenShards":
    """Tokenise the documents, append ``end_id`` to each, and write a new corpus to ``path``.

    Documents are sorted by ascending ``doc_id`` into shards of about ``shard_tokens`` tokens. They
    are never split, so a very long document produces a larger shard. Null and empty texts encode
    to just ``end_id``. Null ids sort first, and rows with duplicate ids are all retained, ordered
    by text hash. Other columns are ignored. Empty input produces a corpus with no shards.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)
    if Folder(spark, f"{path}/manifest").names():
        raise FileExistsError(f"{path} already holds a corpus")
    shards_dir = Folder(spark, f"{path}/shards")
    shards_dir.create()
    shards_uri = shards_dir.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_system, directory = _resolve_filesystem(shards_uri)
        shards = _build_shards(batches, encoder.value, end_id, shard_tokens)
        for shard_index, (token_ids, doc_ids, offsets) in enumerate(shards):
            filename = f"from-{doc_ids[0]}-{uuid.uuid4().hex}.wave"
            with file_system.open_output_stream(f"{directory}/{filename}") as file:
                file.write(serialize_shard(token_ids, doc_ids, offsets))
            yield [shard_index], [filename], [len(token_ids)], [len(doc_ids)]

    texts = docs.select(
        document_id(), sanitize_text().alias("text"), F.xxhash64("text").alias("tie")
    )
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    files = map_batches(
        sorted_texts,
        write_partition,
        "number int, file string, n_tokens long, n_documents long",
    )
    staged_files = stage(files.withColumn("task", F.spark_partition_id()))
    manifest = with_chunked_prefix_sums(
        staged_files, [], "task", ["number"], start=F.col("n_tokens")
    )
    manifest.drop("task", "number").write.mode("append").parquet(f"{path}/manifest")
    return TokenShards(spark, path)


def _read_documents(shard: Shard, start: int) -> Iterator[Columns]:
    token_ids = shard.tokens()
    batch_starts = find_run_starts(shard.bounds[:-1] // SLICE_BYTES).tolist()
    for first, stop in zip(batch_starts, [*batch_starts[1:], len(shard.doc_ids)]):
        offsets = shard.bounds[first : stop + 1]
        lengths = np.diff(offsets)
        yield shard.doc_ids[first:stop], start + offsets[:-1], lengths, pack_token_ids(
            token_ids, offsets
        )


def _find_occurrences(token: int, shard: Shard, start: int) -> Iterator[Columns]:
    positions = shard.occurrences(token)
    doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
    yield start + positions, shard.doc_ids.take(doc_indices), positions - shard.bounds[
        doc_indices
    ]


def _read_tokens_at(
    shard: Shard, start: int, positions: list[int]
) -> Iterator[Columns]:
    yield positions, shard.access(np.array(positions) - start)


class TokenShards:
    """Reader for a sharded corpus. Positions are token offsets from the start of the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self._location = Folder(spark, f"{path}/shards").path
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")

    def _visit(
        self,
        func: Callable[..., Iterable[Columns]],
        schema: str,
        tasks: DataFrame | None = None,
    ) -> DataFrame:
        """Call ``func(shard, start, ...)`` for each row of ``tasks``, by default once per shard."""
        tasks = self.manifest.select("file", "start") if tasks is None else tasks
        shards_uri = self._location

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            file_system, directory = _resolve_filesystem(shards_uri)
            for filename, *args in iter_rows(batches, step=1):
                with file_system.open_input_file(f"{directory}/{filename}") as file:
                    yield from func(Shard(file), *args)

        # Each row represents a whole file, so partitions must not be coalesced based on row size.
        num_partitions = int(
            tasks.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return map_batches(
            tasks.repartition(num_partitions, "start"), process_partition, schema
        )

    def documents(self) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""
        return self._visit(
            _read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token`` with two rank queries per plane and shard."""
        tokens = sorted(set(tokens))
        shard_counts = self._visit(
            lambda shard, _: [(tokens, [shard.count(token) for token in tokens])],
            "token long, occurrences long",
        )
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return each ``position`` of the token, with its ``doc_id`` and in-document ``offset``."""
        return self._visit(
            partial(_find_occurrences, token), "position long, doc_id long, offset long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` at each distinct ``position``, skipping any out of range."""
        start = F.col("start")
        position = F.col("position").cast("bigint")
        last_position = start + F.col("n_tokens") - 1
        bins = F.sequence(
            F.floor(start / _CELL_TOKENS), F.floor(last_position / _CELL_TOKENS)
        )
        tasks = (
            positions.select("position", F.floor(position / _CELL_TOKENS).alias("cell"))
            .join(self.manifest.withColumn("cell", F.explode(bins)), "cell")
            .filter(position.between(start, last_position))
            .groupBy("file", "start", "cell")
            .agg(F.collect_set(position).alias("positions"))
        )
        return self._visit(
            _read_tokens_at, "position long, token long", tasks.drop("cell")
        )
