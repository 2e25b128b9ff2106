"""Evaluate the toxicity classifier on held-out documents. The insults here are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm import queries
from nightledger.llm.corpus import read_table
from nightledger.llm.toxicity import ToxicityModel
from nightledger.llm.toxicity_features import Lexicon, Terms
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_docs_with_invalid_ids
from tests.support import assert_same_rows, make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["snorkle", "blighter", "zorgish"]


def generate_text(seed, num_insults=0):
    rng = Random(seed)
    words = ["".join(rng.choices("abcdef", k=3)) for _ in range(rng.randrange(10, 300))]
    suffix = rng.choice(["", rng.choice(words)])
    words += [insult + suffix for insult in rng.choices(INSULTS, k=num_insults)]
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(900)]
    docs = documents(
        spark,
        [generate_text(doc_id, toxic * (1 + doc_id % 5)) for doc_id, toxic in labels],
    )
    noisy_labels = [*labels, (0, 0), (1, None), (None, 1), (10**9, 1)]
    return ToxicityModel.fit(
        docs, make_df(spark, noisy_labels, LABELS_SCHEMA), max_training_rows=600
    )


def test_held_out_auc_and_accuracy_meet_thresholds(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert len(scores) == read_table(spark, sample_dir, "documents").count()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]

    held_out = scores[scores.held_out].merge(
        read_table(spark, sample_dir, "labels").toPandas()
    )
    toxic, clean = (
        held_out.score[held_out.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (np.sign(toxic[:, None] - clean).mean() + 1) / 2 >= 0.85
    assert (held_out.predicted == held_out.toxic).mean() >= 0.93


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = documents(spark, [generate_text(seed, 3) for seed in range(50)])
    labels = docs.selectExpr("doc_id", f"int({queries.HELD_OUT}) AS toxic")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert labels.where("toxic = 1").count()
    assert queries.toxicity_model(docs, str(tmp_path)) == ToxicityModel(0.0)


def test_classifies_unseen_texts_even_if_obfuscated_inflected_or_long(spark, model):
    clean = [generate_text(seed) for seed in range(1000, 1050)]
    suffixes = ["snorkle zorgish", "SN0RKLE!!! bl!ghter", "blighters zorgishly"]
    toxic = [f"{generate_text(2000)} {suffix}" for suffix in suffixes]
    toxic.append(" ".join([*clean * 3, *INSULTS]))
    docs = documents(spark, clean + toxic)
    assert_same_rows(model.drop_toxic(docs), docs.where(f"doc_id < {len(clean)}"))


def test_scores_all_edge_case_rows(spark, model, no_docs):
    scores = dict(model.scores(documents(spark, EDGE_CASE_TEXTS)).collect())
    assert all(0 <= scores[doc_id] < 0.5 for doc_id in range(len(EDGE_CASE_TEXTS)))
    assert scores[0] == scores[1]
    assert (
        model.scores(make_docs_with_invalid_ids(spark)).where("score < 0.5").count()
        == 5
    )
    assert not model.scores(no_docs).collect()


def test_model_without_training_data_predicts_non_toxic(spark, no_docs):
    empty_model = ToxicityModel.fit(
        make_docs_with_invalid_ids(spark), make_df(spark, [], LABELS_SCHEMA)
    )
    assert empty_model.drop_toxic(make_docs_with_invalid_ids(spark)).count() == 5
    assert ToxicityModel.fit(
        no_docs, make_df(spark, [(1, 1)], LABELS_SCHEMA)
    ) == ToxicityModel(0.0)


def test_uninformative_features_produce_constant_score(spark):
    docs = documents(spark, [None, ""] * 10)
    labels = make_df(
        spark, [(doc_id, int(doc_id < 5)) for doc_id in range(20)], LABELS_SCHEMA
    )
    scores = ToxicityModel.fit(docs, labels, n_trees=2).scores(docs).collect()
    assert len({row.score for row in scores}) == 1


def test_features_are_independent_of_other_texts_in_batch():
    hashes = np.sort(Terms.of(pa.array(["snorkle"])).hashes.ravel())
    lexicon = Lexicon(hashes, np.ones((len(hashes), 1)))
    texts = ["and you", "Snorkle a", "4 YOU old sn0rkle, sooo!!", "o", "oo"]
    batch_features = lexicon.features(pa.array(texts), np.zeros(len(texts), int))
    for i, text in enumerate(texts):
        single_features = lexicon.features(pa.array([text]), np.zeros(1, int))
        assert all(
            values[i] == single_features[name][0]
            for name, values in batch_features.items()
        )
    features = {name: values[2] for name, values in batch_features.items()}
    assert features["second_person_proximity"] == pytest.approx(np.log1p(1 / 2))
    assert features["capital_rate"] == 3 / 16 and features["exclamation_rate"] == 2 / 5
    for name in (
        "word_strong_density",
        "masking_rate",
        "stretching_rate",
        "second_person_rate",
    ):
        assert features[name] == 1 / 5
