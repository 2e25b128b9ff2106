"""Pack tokenized documents into as few training sequences as possible.

Pieces of equal length are interchangeable, so only the length histogram is collected for planning
(``packing_plan``). Each piece is then assigned a slot by its rank among pieces of the same length.
Token ids are stored in ``binary`` columns as little-endian unsigned 32-bit integers.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import (
    to_binary_column,
    counts_to_bounds,
    parent_indices,
    concat_ranges,
)
from nightledger.llm.blocks import Columns, map_blocks
from nightledger.llm.corpus import quoted, select_texts_by_id
from nightledger.llm.encoding import SharedTokenizer
from nightledger.llm.packing_plan import PackingPattern, plan_sequences
from nightledger.operators.relational import aggregate
from nightledger.storage.scratch import materialize

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "last_rank",
    "copies",
    "first_sequence",
    "offset",
)
_PIECES_PER_SALT = 2**16
_MAX_SALTS = 4096


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. Only a document's first piece can be shorter than ``capacity``. A null or empty
    text yields one piece containing only ``eos_id``. Null and duplicate document ids are handled as
    in ``corpus.deduplicate_by_id``.
    """
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_file)

    def split_block(block: pa.RecordBatch) -> Columns:
        tokens = tokenizer.encode(block["text"]).ended_by(eos_id)
        doc_lengths = np.diff(tokens.bounds)
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = parent_indices(counts_to_bounds(piece_counts))
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        length = np.minimum(end, capacity)
        return {
            "doc_id": block["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": end - length,
            "length": length,
            "ids": to_binary_column(tokens.ids, counts_to_bounds(length)),
        }

    return map_blocks(select_texts_by_id(docs), split_block, _PIECES_SCHEMA)


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Input columns
    are preserved, except that any existing ``sequence_id`` or ``offset`` is replaced. The assignment
    depends only on the pieces, not on how they are partitioned.
    """
    passthrough_cols = [
        quoted(name) for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    pieces = materialize(
        pieces.selectExpr("length", f"struct({', '.join(passthrough_cols)}) AS row")
    )
    valid_length_expr = f"IF(length BETWEEN 1 AND {capacity}, length, NULL)"
    length_counts = dict(aggregate(pieces, [valid_length_expr], "count(*)").collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(length_counts, capacity))
    )
    n_salts = min(
        max(length_counts.values(), default=0) // _PIECES_PER_SALT + 16, _MAX_SALTS
    )
    join_condition = F.expr(
        "length = slot_length AND rank BETWEEN first_rank AND last_rank"
    )
    return (
        _rank_within_length(pieces, n_salts)
        .join(F.broadcast(slots), join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts_expr = "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    return aggregate(assigned_pieces, ["sequence_id"], parts_expr).selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _rank_within_length(pieces: DataFrame, n_salts: int) -> DataFrame:
    """Rank pieces from 0 within each length, salted ``n_salts`` ways to avoid skew on common lengths."""
    salted = pieces.selectExpr(
        "*", f"pmod(xxhash64(row.doc_id, row.piece), {n_salts}) AS salt"
    )
    salt_offsets = aggregate(
        salted, ["length", "salt"], "count(*) AS pieces"
    ).selectExpr(
        "length",
        "salt",
        "sum(pieces) OVER (PARTITION BY length ORDER BY salt) - pieces AS before",
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY length, salt ORDER BY row.doc_id, row.piece)"
    )
    return salted.join(salt_offsets, ["length", "salt"]).selectExpr(
        "row", "length", f"before + {row_number_expr} - 1 AS rank"
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table of the piece rank range assigned to each (pattern, length) pair."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in Counter(pattern.lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.repeats
            rows.append(
                (length, first_rank, next_rank[length] - 1, copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += pattern.repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns, strict=True)))
