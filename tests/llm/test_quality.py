"""Test that metrics and perplexities match the reference, and perplexity bands keep normal text."""

from itertools import accumulate
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from nightledger.llm import kneser_ney, queries
from nightledger.llm.corpus import read_table, sanitize_text
from nightledger.llm.kneser_ney import LANGUAGE_HASH, ASSUMED_VOCAB_SIZE, LanguageModel
from nightledger.llm.quality import evaluate_quality
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_docs_with_invalid_ids
from tests.support import assert_same_rows


def test_base_metrics_match_reference_for_edge_case_and_sample_texts(
    mixed_docs, mixed_texts
):
    rows = evaluate_quality(mixed_docs, LanguageModel.train(mixed_docs)).collect()
    expected = [
        (doc_id, *plain.base_quality_metrics(text))
        for doc_id, text in enumerate(mixed_texts)
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    for row in rows:
        assert row.kept is (
            not row.base_failed and row.band_low <= row.perplexity <= row.band_high
        )


def test_reference_model_probabilities_sum_to_one(mixed_texts):
    model = plain.KneserNey(mixed_texts[-5:], 4)
    words = plain.split_on_whitespace(" ".join(mixed_texts[-5:]))
    for context in (words[:3], ["zzz"] * 3, [None] * 3):
        seen_probs = [model.probability((*context, word)) for word in set(words)]
        unseen_mass = (ASSUMED_VOCAB_SIZE - len(seen_probs)) * model.probability(
            (*context, "no word")
        )
        assert sum(seen_probs) + unseen_mass == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 5])
def test_broadcast_and_sharded_perplexities_match_reference(
    spark, mixed_texts, order, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "_TEXT_PER_SHARD", 20_000)
    monkeypatch.setattr(kneser_ney, "_TEXT_PER_BUCKET", 2_000)
    train_df = documents(spark, EDGE_CASE_TEXTS[:13] + mixed_texts[-12:])
    eval_df = documents(spark, EDGE_CASE_TEXTS[:13] + mixed_texts[-24:]).replace(
        "de", "unknown", "lang"
    )
    train_rows = train_df.select("lang", "text").collect()
    reference_models = {
        lang: plain.KneserNey(
            [row.text for row in train_rows if row.lang == lang], order
        )
        for lang in (None, "en", "unknown")
    }
    nonblank_rows = [
        row for row in eval_df.collect() if plain.split_on_whitespace(row.text)
    ]
    expected = {
        row.doc_id: reference_models[row.lang].perplexity(row.text)
        for row in nonblank_rows
    }

    input_df = eval_df.selectExpr("doc_id", LANGUAGE_HASH, sanitize_text())
    for head_entries in (10**6, 300):
        model = LanguageModel.train(train_df, order, head_entries)
        assert model.is_whole == (head_entries > 300)
        assert 0 < len(model.head.value[0]) <= head_entries
        actual = dict(model.perplexities(input_df).drop("language").collect())
        assert actual.pop(0) is None and actual.pop(1) is None and actual.pop(2) is None
        assert actual == pytest.approx(expected, rel=1e-5)


def test_model_and_per_step_shuffle_are_smaller_than_input_text(spark, monkeypatch):
    session = spark.newSession()
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 2)

    def sum_shuffle_bytes(plan_node):
        metrics = plan_node.metrics()
        children = plan_node.children()
        is_shuffle = metrics.contains("shuffleBytesWritten")
        node_bytes = metrics.apply("shuffleBytesWritten").value() if is_shuffle else 0
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    def measure_and_write(writer, path):
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        shuffle_sizes.append(sum_shuffle_bytes(execution.executedPlan()))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    monkeypatch.setattr(kneser_ney, "_TEXT_PER_PASS", 100_000, raising=False)
    # The vocabulary is synthetic, and most bigrams occur only once.
    rng = Random(0)
    words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(400)]
    rows = [(doc_id, "en", text) for doc_id, text in enumerate(texts)]
    docs = session.createDataFrame(
        rows, "doc_id bigint, lang string, text string"
    ).coalesce(2)
    model = LanguageModel.train(docs, head_entries=300)
    scored_df = model.perplexities(docs.selectExpr("doc_id", LANGUAGE_HASH, "text"))
    actual = sorted(scored_df.drop("language").collect())

    n_bytes = sum(map(len, texts))
    reference_model = plain.KneserNey(texts, 2)
    assert 0 < max(shuffle_sizes) < n_bytes
    files = [Path(urlparse(uri).path) for uri in model.shards.inputFiles()]
    assert sum(file.stat().st_size for file in files) < n_bytes
    assert [row.doc_id for row in actual] == list(range(len(texts)))
    expected = [reference_model.perplexity(text) for text in texts[::20]]
    assert [row.perplexity for row in actual[::20]] == pytest.approx(expected, rel=1e-5)


def test_keep_rate_is_higher_for_high_quality_sample_documents(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels").toPandas()
    results = queries.quality_verdicts(spark, sample_dir).toPandas().merge(labels)
    keep_rates = results[~results.base_failed].groupby("quality").kept.mean()
    assert keep_rates[1] >= 0.93 and keep_rates[0] <= keep_rates[1] - 0.15


@pytest.mark.parametrize("lang", ["en", "de"])
def test_results_are_unchanged_when_a_third_of_rows_are_duplicates(
    spark, sample_docs, lang
):
    def train_and_evaluate(df):
        return {
            row.doc_id: row
            for row in evaluate_quality(df, LanguageModel.train(df)).collect()
        }

    docs = sample_docs.select("doc_id", "text", "lang")
    before = train_and_evaluate(docs)
    lang_rows = docs.where(docs.lang == lang).collect()
    kept_rows = (row for row in lang_rows if before[row.doc_id].kept)
    original_id = min(kept_rows, key=lambda row: len(row.text)).doc_id
    duplicate_df = docs.where(docs.doc_id == original_id).drop("doc_id")
    after = train_and_evaluate(
        docs.union(spark.range(-(len(before) // 2), 0).crossJoin(duplicate_df))
    )
    assert len(after) == len(before) * 3 // 2
    for doc_id, row in after.items():
        assert row[1:] == pytest.approx(
            before[original_id if doc_id < 0 else doc_id][1:]
        )


def test_rejects_text_with_improbable_word_order(spark):
    # All words share a suffix, so their trailing bytes cannot predict the next word.
    rng = Random(0)
    words = [f"{letter}ements" for letter in "abcdefghijklmnopqrstuvwxyz"]

    def generate_text(step_sizes):
        return " ".join(
            words[pos % 26] for pos in accumulate(rng.choices(step_sizes, k=200))
        )

    # All texts are synthetic; the last one has a deliberately garbled word order.
    texts = [
        *(generate_text(range(1, 6)) for _ in range(60)),
        generate_text(range(6, 26)),
    ]
    rows = [(doc_id, "en", text) for doc_id, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    quality_df = evaluate_quality(docs, LanguageModel.train(docs))
    assert_same_rows(
        quality_df.where("NOT kept").select("doc_id", "base_failed"), [(60, False)]
    )


def test_rejects_text_outside_per_language_perplexity_band(spark):
    rng = Random(0)
    vocabularies = {
        lang: ["".join(rng.choices(letters, k=6)) for _ in range(size)]
        for lang, letters, size in (
            ("poor", "abcdefgh", 8),
            ("rich", "ijklmnopqrstuvwxyz", 300),
        )
    }
    rows = [
        (lang, rng.choices(words, k=200))
        for lang, words in [*vocabularies.items()] * 60
    ]
    rows += [("poor", rows[1][1]), ("rich", ["z" * length for length in range(40, 70)])]
    rows_with_ids = [
        (doc_id, lang, " ".join(words)) for doc_id, (lang, words) in enumerate(rows)
    ]
    docs = spark.createDataFrame(
        rows_with_ids, "doc_id bigint, lang string, text string"
    )
    results = (
        evaluate_quality(docs, LanguageModel.train(docs)).orderBy("doc_id").collect()
    )
    assert not any(row.base_failed for row in results)
    assert [row.doc_id for row in results if not row.kept] == [120, 121]
    assert results[120].perplexity > results[120].band_high
    assert results[121].perplexity < results[121].band_low
    assert results[0].band_high < results[1].band_low


def test_handles_duplicate_rows_and_empty_input(spark, no_docs):
    empty_model = LanguageModel.train(no_docs)
    assert not evaluate_quality(no_docs, empty_model).collect()
    quality_df = evaluate_quality(make_docs_with_invalid_ids(spark), empty_model)
    assert_same_rows(
        quality_df.selectExpr("kept", "log2(perplexity)"), [(False, 32.0)] * 5
    )
