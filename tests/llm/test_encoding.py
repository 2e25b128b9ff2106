"""Test that encoding with cached chunks matches the token IDs and offsets of full-text encoding."""

import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nightledger.llm import encoding
from nightledger.llm.encoding import SharedTokenizer, tokenizer_path
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS

EDGE_CASE_CHARS = "aZs't9 \n\t\r.,<=!é×Σ\u0301\u0338\u00a0\u0085\u2003\u1680\x1c日😀"
TEXTS_STRATEGY = st.lists(
    st.none() | st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=30), max_size=8
)


def assert_matches_reference_encoding(shared_tokenizer, reference_tokenizer, texts):
    tokens = shared_tokenizer.encode(pa.array(texts, pa.string()))
    for text, (start, end) in zip(texts, pairwise(tokens.bounds), strict=True):
        expected = reference_tokenizer.encode(text or "", add_special_tokens=False)
        assert tokens.ids[start:end].tolist() == expected.ids
        assert list(map(tuple, tokens.spans[start:end].tolist())) == expected.offsets


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_reference_for_arbitrary_texts(spark, name, monkeypatch):
    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(TEXTS_STRATEGY)
    @example(EDGE_CASE_TEXTS)
    def check(texts):
        assert_matches_reference_encoding(
            shared_tokenizer, plain.tokenizer(name), texts
        )

    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 2000)
    shared_tokenizer = SharedTokenizer.load(
        spark, tokenizer_path(name), with_spans=True
    )
    check()


def test_skips_chunking_for_incompatible_tokenizer(spark, tmp_path):
    config = json.loads(
        Path(tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    shared_tokenizer = SharedTokenizer.load(spark, str(path), with_spans=True)
    assert_matches_reference_encoding(
        shared_tokenizer, Tokenizer.from_file(str(path)), EDGE_CASE_TEXTS[:10]
    )
