"""Tests for writing token IDs to a token store and reading them back by key."""

from zlib import crc32

import numpy as np
import pytest

from nightledger.llm import queries
from nightledger.llm.encoding import tokenizer_path
from nightledger.llm.perfect_hash import PerfectHash
from nightledger.llm.token_store import TokenStore
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_docs_with_invalid_ids
from tests.support import assert_same_rows, make_df

TOKENIZER = "word_bpe_49k.json"


@pytest.mark.parametrize("count", [0, 1, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count, dtype=np.uint64) << np.uint64(40)
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert len(serialized) <= 100 + count / 2


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.zeros(2, np.uint64))


def test_sample_documents_round_trip(spark, sample_dir, sample_docs):
    expected, offset = [], 0
    for row in sample_docs.orderBy("doc_id").collect():
        ids = np.array([*plain.encode_text(row.text, TOKENIZER).ids, 2], "<u4")
        expected.append((row.doc_id, offset, len(ids), crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.stored_token_ids(spark, sample_dir), expected)


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_shards_store_raw_ids_in_order_and_unknown_keys_are_not_found(
    spark, tmp_path, end_id, id_type
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = [(i - 5) * 10**17 for i in range(len(EDGE_CASE_TEXTS))]
    ids = [
        [*plain.encode_text(text, TOKENIZER).ids, end_id] for text in EDGE_CASE_TEXTS
    ]
    docs = documents(session, EDGE_CASE_TEXTS, keys)
    store_dir = tmp_path / "ids 100%"
    TokenStore.write(
        docs, str(store_dir), tokenizer_path(TOKENIZER), end_id, keys_per_part=2
    )

    shards = [np.fromfile(path, id_type) for path in sorted(store_dir.glob("shards/*"))]
    assert len(shards) > 1 and np.concatenate(shards).tolist() == sum(ids, [])
    store = TokenStore.open(session, str(store_dir))
    assert [store.get(key).tolist() for key in keys] == ids
    assert all(store.get(unknown_key) is None for unknown_key in range(1, 300))
    lookup_rows = [(key,) for key in [*keys[::2] * 2, None, *range(1, 300)]]
    assert_same_rows(
        store.read(make_df(session, lookup_rows, "doc_id bigint")),
        [
            (
                keys[n],
                sum(map(len, ids[:n])),
                len(ids[n]),
                np.array(ids[n], "<u4").tobytes(),
            )
            for n in range(0, len(keys), 2)
        ],
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(docs, str(store_dir), tokenizer_path(TOKENIZER), end_id)


def test_handles_duplicate_doc_ids_and_empty_input(spark, no_docs, tmp_path):
    def write_and_read(docs, name):
        store = TokenStore.write(
            docs, str(tmp_path / name), tokenizer_path(TOKENIZER), 2
        )
        return store.read(make_docs_with_invalid_ids(spark)).drop("ids")

    assert_same_rows(
        write_and_read(make_docs_with_invalid_ids(spark), "odd"),
        [(-1, 0, 2), (2**62, 2, 3)],
    )
    assert not write_and_read(no_docs, "empty").collect()
