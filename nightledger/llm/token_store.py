"""Store token ids in raw binary shards, with an index for constant-time document lookup.

A store is a directory containing:

- ``shards/<n>.bin``: raw token ids, little-endian and 16 or 32 bits wide. Read in shard order,
  documents are sorted by ascending ``doc_id``;
- ``index/<n>.idx``: for the keys that hash to partition ``n``, the byte length of a minimal perfect
  hash function, the serialized function, and one ``_INDEX_RECORD_DTYPE`` record per slot;
- ``store.json``: metadata, written last as the commit marker. The store is invalid without it.

A file's content depends only on its name, and it is committed by renaming a temporary file, so
tasks can safely fail or run twice.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain, pairwise
from posixpath import dirname
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from nightledger.llm.arrays import (
    to_binary_column,
    counts_to_bounds,
    mix64,
    run_bounds,
    slice_by_budget,
)
from nightledger.llm.blocks import Columns, map_batches, map_buckets, iter_text_blocks
from nightledger.llm.corpus import select_texts_by_id
from nightledger.llm.encoding import SharedTokenizer
from nightledger.llm.perfect_hash import PerfectHash
from nightledger.operators.relational import aggregate
from nightledger.storage.files import Folder
from nightledger.storage.scratch import workspace

_LOCATION_FIELDS = [
    ("shard", "<u4"),
    ("n_tokens", "<u4"),
    ("offset", "<u8"),
    ("start", "<u8"),
]
_INDEX_RECORD_DTYPE = np.dtype([("fingerprint", "<u8"), *_LOCATION_FIELDS])
_WRITE_RESULT_SCHEMA = "doc_id bigint, shard int, n_tokens bigint, offset bigint"
_METADATA_FILE = "store.json"
_SPARK_HASH_SEED = 42
_TOKENS_PER_BATCH = 2**21


@dataclass(frozen=True)
class TokenStore:
    """A committed token store. Use :meth:`write` to create one or :meth:`open` to load one."""

    uri: str
    id_type: str
    parts: int
    empty_parts: Sequence[int] = ()

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        location: str,
        tokenizer_file: str,
        eos_token_id: int,
        keys_per_part: int = 2**15,
    ) -> "TokenStore":
        """Tokenize each full text, append ``eos_token_id`` and write to an unused ``location``.

        A null or empty text is stored as just the EOS token, and an empty table as an empty store.
        Null and duplicate ids are handled as in ``corpus.deduplicate_by_id``. One shard is written
        per shuffle partition, and executors must be able to access ``location`` through pyarrow.
        """
        spark = docs.sparkSession
        folder = Folder(spark, location)
        if any(map(folder.holds, (_METADATA_FILE, "shards", "index"))):
            raise FileExistsError(
                f"{folder.location} already holds a token store or part of one"
            )
        tokenizer = SharedTokenizer.load(spark, tokenizer_file)
        id_type = (
            "<u2" if max(tokenizer.vocabulary_size - 1, eos_token_id) < 2**16 else "<u4"
        )
        texts = select_texts_by_id(docs)
        store = cls(
            _get_executor_uri(folder), id_type, texts.count() // keys_per_part + 1
        )
        with workspace(spark) as work:
            nonempty_parts = store._write_index(
                work.store(store._write_shards(texts, tokenizer, eos_token_id))
            )
        store = replace(
            store, empty_parts=sorted(set(range(store.parts)) - nonempty_parts)
        )
        metadata = {
            "id_type": id_type,
            "parts": store.parts,
            "empty_parts": store.empty_parts,
        }
        folder.publish(_METADATA_FILE, json.dumps(metadata).encode())
        return store

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "TokenStore":
        """Open the existing store at ``location``."""
        folder = Folder(spark, location)
        return cls(
            _get_executor_uri(folder), **json.loads(folder.read_text(_METADATA_FILE))
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if missing, using two reads and no Spark job."""
        key = np.array([doc_id], "<i8")
        digest = xxhash.xxh64_digest(key, _SPARK_HASH_SEED)
        _, records = self._records(
            int.from_bytes(digest, "big", signed=True) % self.parts, key
        )
        if not len(records):
            return None
        return self._ids(
            int(records["shard"][0]), records["offset"], records["n_tokens"]
        )

    def read(self, keys: DataFrame) -> DataFrame:
        """Look up the distinct ``keys.doc_id`` values in the index and read the matching documents.

        Returns ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens`` and
        ``ids`` as little-endian unsigned 32-bit integers.
        """

        def look_up_locations(group: pa.Table) -> Columns:
            requested_ids = group["doc_id"].to_numpy()
            matched_ids, records = self._records(
                group["bucket"][0].as_py(), requested_ids
            )
            return {"doc_id": matched_ids} | {
                name: records[name] for name, _ in _LOCATION_FIELDS
            }

        def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in chain.from_iterable(map(_split_batch_by_shard, batches)):
                lengths = batch["n_tokens"].to_numpy()
                token_ids = self._ids(
                    batch["shard"][0].as_py(), batch["offset"].to_numpy(), lengths
                )
                passthrough_cols = {
                    name: batch[name] for name in ("doc_id", "start", "n_tokens")
                }
                yield passthrough_cols | {
                    "ids": to_binary_column(token_ids, counts_to_bounds(lengths))
                }

        valid_keys = keys.selectExpr("bigint(doc_id) AS doc_id").where(
            "doc_id IS NOT NULL"
        )
        locations = self._by_part(
            valid_keys.distinct(),
            look_up_locations,
            f"{_WRITE_RESULT_SCHEMA}, start bigint",
        )
        sorted_locations = locations.repartition("shard").sortWithinPartitions(
            "shard", "offset"
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(sorted_locations, fetch_tokens, schema)

    def _write_shards(
        self, texts: DataFrame, tokenizer: SharedTokenizer, eos_token_id: int
    ) -> DataFrame:
        """Stream each ``doc_id`` range partition to a shard and return every document's location."""

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            blocks = iter_text_blocks(batches)
            if (first_block := next(blocks, None)) is None:
                return
            shard = TaskContext.get().partitionId()
            tokens_written = 0
            with _open_atomic_output(self._shard_uri(shard)) as file:
                for block in chain([first_block], blocks):
                    tokens = tokenizer.encode(block["text"]).ended_by(eos_token_id)
                    file.write(tokens.ids.astype(self.id_type).tobytes())
                    yield {
                        "doc_id": block["doc_id"],
                        "shard": np.full(len(block), shard),
                        "n_tokens": np.diff(tokens.bounds),
                        "offset": tokens_written + tokens.bounds[:-1],
                    }
                    tokens_written += len(tokens.ids)

        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        return map_batches(sorted_texts, write_shard, _WRITE_RESULT_SCHEMA)

    def _write_index(self, locations: DataFrame) -> set[int]:
        """Write an index file for each non-empty partition and return those partition numbers."""

        def write_index_file(group: pa.Table) -> Columns:
            keys = group["doc_id"].to_numpy().view(np.uint64)
            perfect_hash = PerfectHash.build(keys)
            slots = perfect_hash.slots(keys)
            records = np.zeros(len(keys), _INDEX_RECORD_DTYPE)
            records["fingerprint"][slots] = mix64(keys)
            for name, _ in _LOCATION_FIELDS:
                records[name][slots] = group[name].to_numpy()
            header = perfect_hash.to_bytes()
            with _open_atomic_output(
                self._index_uri(group["bucket"][0].as_py())
            ) as file:
                file.write(
                    len(header).to_bytes(8, "little") + header + records.tobytes()
                )
            return {"part": group["bucket"][:1]}

        shard_offsets = aggregate(
            locations, ["shard"], "sum(n_tokens) AS size"
        ).selectExpr("shard", "sum(size) OVER (ORDER BY shard) - size AS shard_start")
        index_entries = locations.join(shard_offsets, "shard").selectExpr(
            "*", "shard_start + offset AS start"
        )
        return {
            part
            for (part,) in self._by_part(
                index_entries, write_index_file, "part int"
            ).collect()
        }

    def _records(self, part: int, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``doc_ids`` that match their slot's fingerprint, and their index records."""
        if part in self.empty_parts:
            return doc_ids[:0], np.zeros(0, _INDEX_RECORD_DTYPE)
        uri = self._index_uri(part)
        keys = doc_ids.view(np.uint64)
        perfect_hash, records_offset = _read_index_header(uri)
        slots = perfect_hash.slots(keys)
        candidates = np.flatnonzero(slots >= 0)
        positions = records_offset + slots[candidates] * _INDEX_RECORD_DTYPE.itemsize
        content = _read_spans(
            uri, positions, np.full(len(candidates), _INDEX_RECORD_DTYPE.itemsize)
        )
        records = np.frombuffer(content, _INDEX_RECORD_DTYPE)
        is_match = records["fingerprint"] == mix64(keys[candidates])
        return doc_ids[candidates[is_match]], records[is_match]

    def _ids(self, shard: int, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        bytes_per_token = np.dtype(self.id_type).itemsize
        positions = offsets.astype(np.int64) * bytes_per_token
        sizes = lengths.astype(np.int64) * bytes_per_token
        content = _read_spans(self._shard_uri(shard), positions, sizes)
        return np.frombuffer(content, self.id_type).astype("<u4")

    def _by_part(
        self, df: DataFrame, func: Callable[[pa.Table], Columns], schema: str
    ) -> DataFrame:
        bucketed = df.selectExpr(
            "*", f"int(pmod(xxhash64(doc_id), {self.parts})) AS bucket"
        )
        return map_buckets(bucketed, self.parts, func, schema)

    def _shard_uri(self, shard: int) -> str:
        return f"{self.uri}/shards/{shard:08d}.bin"

    def _index_uri(self, part: int) -> str:
        return f"{self.uri}/index/{part:08d}.idx"


def _split_batch_by_shard(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(run_bounds(batch["shard"].to_numpy()).tolist()):
        shard_batch = batch[start:end]
        for row_slice in slice_by_budget(
            shard_batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
        ):
            yield shard_batch[row_slice]


@lru_cache(maxsize=1024)
def _read_index_header(uri: str) -> tuple[PerfectHash, int]:
    """Return an index file's perfect hash function and the byte offset of its records."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        header_size = int.from_bytes(file.read(8), "little")
        return PerfectHash.from_bytes(file.read(header_size)), 8 + header_size


def _read_spans(uri: str, positions: np.ndarray, sizes: np.ndarray) -> bytes:
    """Return a file's byte ranges in the given order, coalescing adjacent ranges into one read."""
    if not len(positions):
        return b""
    order = np.argsort(positions)
    skipped_bytes = positions[order] - counts_to_bounds(sizes[order])[:-1]
    chunks = [b""] * len(order)
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_file(path) as file:
        for run in np.split(order, run_bounds(skipped_bytes)[1:-1]):
            bounds = counts_to_bounds(sizes[run]).tolist()
            content = memoryview(file.read_at(bounds[-1], int(positions[run[0]])))
            if len(content) < bounds[-1]:
                raise EOFError(f"{uri} is shorter than the index says")
            for span_index, (start, end) in zip(
                run.tolist(), pairwise(bounds), strict=True
            ):
                chunks[span_index] = content[start:end]
    return b"".join(chunks)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``uri`` on success."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(dirname(path))
    temp_path = f"{dirname(path)}/_draft-{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, path)


def _get_executor_uri(folder: Folder) -> str:
    if uri := folder.arrow_uri():
        return uri
    raise ValueError(f"Python tasks cannot reach {folder.location}")
