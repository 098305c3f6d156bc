"""A weakly supervised quality classifier that needs no labelled documents.

Overlapping labelling functions vote on every document. Expectation-maximisation estimates the
accuracy of each from their agreements and disagreements (Dawid and Skene, 1979). The
resulting posterior labels train a linear scorer on hashed features, which also classifies the
documents on which the labelling functions abstain or conflict.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, isnotnull, xxhash64

from rollbook.llm.corpus import Folder, read_table, text_or_empty, select_texts
from rollbook.llm.quality_signals import (
    ABSTAIN,
    FEATURE_BUCKETS,
    GOOD,
    JUNK,
    LABELLERS,
    JunkType,
    Labeller,
    TextProfile,
)
from rollbook.llm.workers import map_rows, prepare_workers

MAX_TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.5

# Prior pseudo-counts: a labeller is assumed to reject 16 of 20 texts of a junk type it targets,
# and 1 of 20 other texts.
PRIOR_HITS = 16
PRIOR_FALSE_ALARMS = 1
PRIOR_VOTES = 20
EM_TOLERANCE, EM_MAX_ITERATIONS = 1e-7, 1_000
RIDGE, DESCENT_STEPS = 1e-4, 250


@dataclass(frozen=True)
class LabelModel:
    """Estimated accuracy of each labeller on good documents and on each :class:`JunkType`.

    Junk types are separate classes because each heuristic detects only some of them. With a single
    junk class, the types that most labellers agree on would make the rest look good.

    Attributes:
        shares: Class priors: the fraction of good documents, then that of each junk type.
        rejections: One row per class, in the same order, with each labeller's probability of
            voting junk given that it does not abstain.
    """

    shares: np.ndarray
    rejections: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labellers: Sequence[Labeller]
    ) -> Self:
        """Fit the model by EM from the distinct rows of ``votes`` and their document ``counts``."""
        target_mask = [
            [bool(junk_type & labeller.kinds) for labeller in labellers]
            for junk_type in (JunkType(0), *JunkType)
        ]
        prior = np.where(target_mask, PRIOR_HITS, PRIOR_FALSE_ALARMS)
        posteriors = np.zeros((len(votes), len(prior)))
        for _ in range(EM_MAX_ITERATIONS):
            expected_counts = posteriors.T * counts
            class_counts = expected_counts.sum(axis=1) + 1
            junk_votes = expected_counts @ (votes == JUNK)
            total_votes = expected_counts @ (votes != ABSTAIN)
            model = cls(
                class_counts / class_counts.sum(),
                (junk_votes + prior) / (total_votes + PRIOR_VOTES),
            )
            previous = posteriors
            posteriors = model._chances(votes)
            if np.allclose(posteriors, previous, rtol=0, atol=EM_TOLERANCE):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of ``votes``."""
        return self._chances(votes)[:, 0]

    def _chances(self, votes: np.ndarray) -> np.ndarray:
        junk_vote_loglik = (votes == JUNK) @ np.log(self.rejections).T
        good_vote_loglik = (votes == GOOD) @ np.log1p(-self.rejections).T
        log_joint = np.log(self.shares) + junk_vote_loglik + good_vote_loglik
        return np.exp(log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True))


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer on hashed features, and the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Return the probability that a text is good, or 0 if it has no words."""
        profile = TextProfile(text)
        if not profile.words:
            return 0.0
        features = profile.features()
        return float(
            _sigmoid(self.bias + self.weights[list(features)] @ list(features.values()))
        )


def fit_quality_model(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_training_documents: int = MAX_TRAINING_DOCUMENTS,
) -> QualityModel:
    """Train a classifier that separates prose from junk on unlabelled ``documents``.

    The label model is fitted on the votes of all documents, aggregated to one count per vote
    pattern (at most ``3 ** len(labellers)``). The scorer is fitted on a sample of at most
    ``max_training_documents``, selected by id hash. Texts without words do not contribute to
    training; if there are no others, the model scores every text with words 0.5.
    """
    texts = select_texts(documents)
    count_votes = partial(_count_votes, labellers=labellers)
    patterns = (
        map_rows(texts.select("text"), count_votes, "votes array<tinyint>, count long")
        .groupBy("votes")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    label_model = LabelModel.fit(
        _to_vote_matrix(patterns, labellers), patterns["count"].to_numpy(), labellers
    )

    sample = _sample_by_id_hash(texts, max_training_documents).select("text")
    schema = "votes array<tinyint>, buckets array<smallint>, values array<float>"
    examples = map_rows(
        sample, partial(_extract_votes_and_features, labellers=labellers), schema
    ).toArrow()
    posteriors = label_model.posterior(_to_vote_matrix(examples, labellers))
    return QualityModel(label_model, *_fit_scorer(examples, posteriors))


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``kept`` flag, in one scan without a shuffle.

    A score equal to ``threshold`` is kept. Null and empty texts score 0, and duplicate rows are
    preserved. Rows with a null id are dropped, other columns are ignored and an empty
    input returns no rows.
    """
    score = _build_scoring_udf(documents.sparkSession, model)("text").alias("score")
    scores = select_texts(documents).select("doc_id", score)
    return scores.withColumn("kept", col("score") >= threshold)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as kept, with all their columns."""
    score = _build_scoring_udf(documents.sparkSession, model)(text_or_empty("text"))
    return documents.filter(isnotnull("doc_id") & (score >= threshold))


def quality_scores(spark: SparkSession, source: Folder) -> DataFrame:
    """Fit a model on the documents table and return each document's score and ``kept`` flag."""
    documents = read_table(spark, source, "documents")
    return score_quality(documents, fit_quality_model(documents))


def _build_scoring_udf(
    spark: SparkSession, model: QualityModel
) -> Callable[[Column | str], Column]:
    prepare_workers(spark)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array((model.score(text.as_py()) for text in texts), pa.float64())

    return quality_score


def _count_votes(
    texts: Iterator[tuple], labellers: Sequence[Labeller]
) -> Iterator[tuple]:
    profiles = (TextProfile(text) for (text,) in texts)
    yield from Counter(
        tuple(labeller.vote(profile) for labeller in labellers) for profile in profiles
    ).items()


def _extract_votes_and_features(
    texts: Iterator[tuple], labellers: Sequence[Labeller]
) -> Iterator[tuple]:
    for (text,) in texts:
        profile = TextProfile(text)
        if profile.words:
            features = profile.features()
            yield [labeller.vote(profile) for labeller in labellers], [*features], [
                *features.values()
            ]


def _to_vote_matrix(table: pa.Table, labellers: Sequence[Labeller]) -> np.ndarray:
    return pc.list_flatten(table["votes"]).to_numpy().reshape(-1, len(labellers))


def _sample_by_id_hash(texts: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows whose ids hash below a cutoff."""
    id_hash = xxhash64("doc_id").alias("draw")
    # Prefilter to twice the expected hash range, so each task emits only its share of the top-k.
    hash_bound = (4 * (max_rows + 1) / max(texts.count(), 1) - 1) * 2.0**63
    smallest_hashes = (
        texts.select(id_hash)
        .filter(col("draw") <= hash_bound)
        .orderBy("draw")
        .limit(max_rows + 1)
    )
    num_candidates, cutoff = smallest_hashes.agg(count("*"), F.max("draw")).first()
    return texts.filter(
        id_hash < cutoff if num_candidates > max_rows else id_hash <= hash_bound
    )


def _fit_scorer(examples: pa.Table, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression on soft ``targets`` by Nesterov gradient descent.

    Returns the weights and bias. The bias is fixed at the log-odds of a good document, so a text
    with only unseen features scores the base rate.
    """
    weights = lookahead = np.zeros(FEATURE_BUCKETS)
    bias = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    if not len(targets):
        return weights, bias
    row_lengths = pc.list_value_length(examples["buckets"]).to_numpy()
    row_offsets = np.cumsum(row_lengths) - row_lengths
    buckets = pc.list_flatten(examples["buckets"]).to_numpy().astype(np.intp)
    values = pc.list_flatten(examples["values"]).to_numpy().astype(np.float64)

    lipschitz_bound = np.square(values).sum() / len(targets) / 4 + RIDGE
    for step in range(DESCENT_STEPS):
        margins = bias + np.add.reduceat(lookahead.take(buckets) * values, row_offsets)
        errors = (_sigmoid(margins) - targets) / len(targets)
        gradient = (
            np.bincount(buckets, errors.repeat(row_lengths) * values, FEATURE_BUCKETS)
            + RIDGE * lookahead
        )
        weights, previous = lookahead - gradient / lipschitz_bound, weights
        lookahead = weights + step / (step + 3) * (weights - previous)
    return weights, bias


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
