"""Toxicity classifier: gradient-boosted trees on dense text features, with isotonic calibration.

The features use a lexicon learned from the labelled documents, so it covers the same languages.
To avoid target leakage, the training documents are split into folds, and each document's features
come from an out-of-fold version of the lexicon, selected by the ``edition`` column. The trees are
fitted on all folds but one, and the calibration on the held-out fold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import (
    flatten_lists,
    to_list_column,
    parent_indices,
    run_bounds,
)
from nightledger.llm.blocks import Columns, annotate, map_blocks
from nightledger.llm.corpus import sanitize_text, select_texts_by_id
from nightledger.llm.toxicity_features import MIN_EVIDENCE, Lexicon, Terms
from nightledger.operators.relational import aggregate
from nightledger.storage.scratch import workspace

TOXICITY_THRESHOLD = 0.5

_NUM_FOLDS = 5
_FULL_LEXICON_INDEX = _NUM_FOLDS
_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_NUM_FOLDS)
]
_WILSON_Z = 2
_TRAINING_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. If trained without both classes, it has no trees and predicts ``prior``."""

    prior: float
    lexicon: Broadcast | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 50_000,
        max_lexicon_terms: int = 100_000,
        n_trees: int = 20,
    ) -> "ToxicityModel":
        """Train on the texts in ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        At most ``max_training_rows`` labelled documents are used, sampled by a hash of the id.
        Null labels are ignored, and a document with both labels counts as toxic.
        """
        spark = docs.sparkSession
        with workspace(spark) as work:
            sample = work.store(_sample_labelled_docs(docs, labels, max_training_rows))
            num_classes_expr = "count(DISTINCT toxic) FILTER (WHERE fold > 0)"
            num_rows, prior, num_classes = sample.selectExpr(
                "count(*)", "avg(toxic)", num_classes_expr
            ).first()
            if num_classes < 2:
                return cls(prior or 0.0)
            lexicon = spark.sparkContext.broadcast(
                _build_lexicon(sample, prior, max_lexicon_terms)
            )
            features_df = work.store(
                _extract_text_features(
                    sample.withColumn("edition", sample.fold), lexicon
                )
                .repartition(num_rows // _TRAINING_ROWS_PER_TASK + 1)
                .sortWithinPartitions("doc_id")
            )
            classifier = GBTClassifier(
                labelCol="toxic",
                maxIter=n_trees,
                maxDepth=3,
                maxBins=64,
                minInstancesPerNode=3,
                stepSize=0.3,
                seed=0,
            )
            trees = classifier.fit(features_df.where("fold > 0"))
            return cls(
                prior,
                lexicon,
                trees,
                _fit_calibration(trees, features_df.where("fold = 0")),
            )

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the toxicity probability, for each row of ``docs``.

        A null text is scored as empty. Rows with null or duplicate ids are scored like any others.
        """
        return self._scored(docs, "doc_id").select("doc_id", "score")

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
        scored = self._scored(docs, "struct(*) AS row")
        return scored.where(scored.score < threshold).select("row.*")

    def _scored(self, docs: DataFrame, passthrough_expr: str) -> DataFrame:
        texts = docs.selectExpr(
            passthrough_expr, sanitize_text(), f"{_FULL_LEXICON_INDEX} AS edition"
        )
        if self.trees is None:
            return texts.withColumn("score", F.lit(self.prior))
        features_df = _extract_text_features(texts, self.lexicon)
        return self.calibration.transform(_with_raw_score(self.trees, features_df))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    doc_labels = aggregate(
        labels.where("toxic IN (0, 1)"), ["doc_id"], "max(int(toxic)) AS toxic"
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    labelled_docs = select_texts_by_id(docs).join(sampled_labels, "doc_id")
    return labelled_docs.selectExpr("*", f"pmod(hash(doc_id), {_NUM_FOLDS}) AS fold")


def _build_lexicon(sample: DataFrame, prior: float, max_terms: int) -> Lexicon:
    """Build the toxic-term lexicon, with one out-of-fold version per fold and one using all folds.

    A term's evidence is the lower Wilson bound on the toxic rate of the documents containing it,
    rescaled so that the overall toxic rate (``prior``) maps to 0.
    """

    def build_evidence_expr(held_out_fold: int) -> str:
        folds = [fold for fold in range(_NUM_FOLDS) if fold != held_out_fold]
        toxic, clean = (
            f"double({' + '.join(f'{label}_{fold}' for fold in folds)})"
            for label in ("toxic", "clean")
        )
        z, total = _WILSON_Z, f"({toxic} + {clean})"
        margin = f"{z} * sqrt({toxic} * {clean} / greatest({total}, 1) + {z * z / 4})"
        lower_bound = f"({toxic} + {z * z / 2} - {margin}) / ({total} + {z * z})"
        return f"({lower_bound} - {prior}D) / {1 - prior}D"

    counts = map_blocks(
        sample, _count_terms, f"term bigint, {' int, '.join(_COUNT_COLUMNS)} int"
    )
    totals = aggregate(
        counts, ["term"], *(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS)
    )
    evidence_exprs = ", ".join(map(build_evidence_expr, range(_NUM_FOLDS + 1)))
    top_terms = (
        totals.selectExpr("term", f"array({evidence_exprs}) AS evidence")
        .where(f"array_max(evidence) >= {MIN_EVIDENCE}")
        .orderBy(F.expr("-array_max(evidence)"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    evidence, _ = flatten_lists(top_terms["evidence"].combine_chunks())
    # Zero out weak evidence so that terms selected only by other versions do not leak into this one.
    evidence = np.where(evidence >= MIN_EVIDENCE, evidence, 0).reshape(
        -1, _NUM_FOLDS + 1
    )
    return Lexicon(top_terms["term"].to_numpy(), evidence)


def _count_terms(block: pa.RecordBatch) -> Columns:
    """Compute each term's document frequency within a block, by label and fold."""
    terms = Terms.of(block["text"])
    hashes, codes = np.unique(terms.hashes, return_inverse=True)
    term_doc_keys = np.sort(
        (codes[:, terms.codes] * len(block) + parent_indices(terms.bounds)).ravel()
    )
    term_indices, doc_indices = np.divmod(
        term_doc_keys[run_bounds(term_doc_keys)[:-1]], len(block)
    )
    column_indices = (
        block["toxic"].to_numpy() * _NUM_FOLDS + block["fold"].to_numpy()
    )[doc_indices]
    counts = np.bincount(
        column_indices * len(hashes) + term_indices,
        minlength=len(_COUNT_COLUMNS) * len(hashes),
    )
    return {
        "term": hashes,
        **dict(zip(_COUNT_COLUMNS, np.split(counts, len(_COUNT_COLUMNS)), strict=True)),
    }


def _extract_text_features(texts: DataFrame, lexicon: Broadcast) -> DataFrame:
    """Replace the ``text`` and ``edition`` (lexicon version) columns with a ``features`` vector."""

    def compute_features(block: pa.RecordBatch) -> Columns:
        features = lexicon.value.features(block["text"], block["edition"].to_numpy())
        matrix = np.column_stack(list(features.values()))
        return {
            "features": to_list_column(
                matrix.ravel(), np.arange(len(block) + 1) * len(features)
            )
        }

    passthrough_cols = [
        name for name in texts.columns if name not in ("text", "edition")
    ]
    features_df = annotate(
        texts, passthrough_cols, compute_features, "features array<double>"
    )
    return features_df.withColumn("features", array_to_vector(F.col("features")))


def _with_raw_score(trees: GBTClassificationModel, features_df: DataFrame) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw", vector_to_array(F.col("probability"))[1]
    )


def _fit_calibration(
    trees: GBTClassificationModel, holdout_df: DataFrame
) -> IsotonicRegressionModel:
    """Fit an isotonic regression from raw scores to observed toxic rates, anchored at 0 and 1."""
    anchor_points = holdout_df.sparkSession.sql(
        "VALUES (0D, 0), (1D, 1) AS ends(raw, toxic)"
    )
    calibration_df = (
        _with_raw_score(trees, holdout_df).select("raw", "toxic").union(anchor_points)
    )
    regression = IsotonicRegression(
        featuresCol="raw", labelCol="toxic", predictionCol="score"
    )
    return regression.fit(calibration_df)
