"""Test that each pipeline stage removes only the bad documents injected for that stage."""

import numpy as np
import pytest

import corpus_pipeline
from nightledger.storage.scratch import materialize
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, mutate_words, documents, generate_words
from tests.support import assert_same_rows, make_df

CLEAN_TEXTS = [
    *EDGE_CASE_TEXTS[:4],
    *(" ".join(generate_words(seed, 100 + seed)) for seed in range(120)),
]
BENCHMARK_QUESTION = " ".join(generate_words(900, 20))
# "snorkle" is a synthetic stand-in for a toxic word.
BAD_TEXTS_BY_STAGE = {
    "toxicity": [
        " ".join([*generate_words(seed, seed - 400), "snorkle"])
        for seed in range(500, 560)
    ],
    "ngram_jaccard_join": [
        CLEAN_TEXTS[10],
        " ".join(mutate_words(CLEAN_TEXTS[11].split(), 0, 2)),
    ],
    "substring_dedup": [" ".join(CLEAN_TEXTS[12].split()[20:80])],
    "benchmark_decontamination": [
        " ".join([*generate_words(901, 100), BENCHMARK_QUESTION])
    ],
}
QUOTING = f"before {' '.join(CLEAN_TEXTS[13].split()[:60])} after"
AFTER_THE_CUT = "before after"


def write_side_tables(spark, data_dir, labels, items):
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the stages in order and return the input and each stage's output, keyed by name."""
    texts = [
        *CLEAN_TEXTS,
        *(text for bad_texts in BAD_TEXTS_BY_STAGE.values() for text in bad_texts),
        QUOTING,
    ]
    labels = [
        (doc_id, int(text in BAD_TEXTS_BY_STAGE["toxicity"]))
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_side_tables(
        spark, tmp_path_factory.mktemp("corpus"), labels, [(1, BENCHMARK_QUESTION)]
    )
    ids = [*range(len(texts)), 20, None]
    tables = {"input": documents(spark, [*texts, CLEAN_TEXTS[20], "no id"], ids)}
    for name, stage in corpus_pipeline.STAGES:
        tables[name] = materialize(stage(spark, [*tables.values()][-1], data_dir))
    return tables


def test_each_filter_drops_only_its_bad_documents(outputs):
    input_df = outputs["input"]
    for name, bad_texts in BAD_TEXTS_BY_STAGE.items():
        output_df = outputs[name]
        assert output_df.dtypes == input_df.dtypes
        extra_removals = {
            "ngram_jaccard_join": [CLEAN_TEXTS[20], "no id"],
            "substring_dedup": [QUOTING],
        }
        expected_removed = [
            (text,) for text in bad_texts + extra_removals.get(name, [])
        ]
        assert_same_rows(input_df.exceptAll(output_df).select("text"), expected_removed)
        expected_added = (
            [(AFTER_THE_CUT, len(AFTER_THE_CUT))] if name == "substring_dedup" else []
        )
        assert_same_rows(
            output_df.exceptAll(input_df).select("text", "n_chars"), expected_added
        )
        input_df = output_df


def test_final_stage_packs_tokens_of_remaining_documents(outputs):
    pieces = sorted(outputs["best_fit_packing"].collect())
    packed = np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist()
    encoded = (
        plain.encode_text(text, "byte_bpe_50k.json").ids
        for text in [*CLEAN_TEXTS, AFTER_THE_CUT]
    )
    assert packed == [token for ids in encoded for token in (*ids, 0)]


def test_handles_empty_inputs(spark, no_docs, tmp_path, outputs):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, write_side_tables(spark, tmp_path, [], []))
    assert (
        packed_df.dtypes == outputs["best_fit_packing"].dtypes
        and not packed_df.collect()
    )
