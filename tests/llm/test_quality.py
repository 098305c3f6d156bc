"""Evaluate the quality classifier against ground-truth labels not used in training."""

from dataclasses import replace
from random import Random

import numpy as np
import pytest

from rollbook.llm import quality
from rollbook.llm.corpus import read_table
from rollbook.llm.quality_signals import ABSTAIN, GOOD, JUNK, LABELLERS, JunkType
from tests.llm.support import documents, random_text
from tests.support import rows_of


@pytest.fixture(scope="module")
def model(spark, sample):
    return quality.fit_quality_model(
        read_table(spark, sample, "documents").where("doc_id % 2 = 0")
    )


def test_label_model_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    # Three labellers per junk type, plus one that covers all types but votes at random.
    labellers = [
        replace(LABELLERS[0], kinds=junk_types)
        for junk_types in [~JunkType(0), *3 * list(JunkType)]
    ]
    target_mask = [
        [bool(junk_type & labeller.kinds) for labeller in labellers]
        for junk_type in (JunkType(0), *JunkType)
    ]
    rejection_rates = np.where(
        target_mask, rng.uniform(0.6, 0.95, len(labellers)), 0.02
    )
    rejection_rates[:, 0] = 0.5
    true_classes = rng.choice(5, 100_000, p=[0.6, 0.1, 0.1, 0.1, 0.1])
    votes = np.where(
        rng.random(rejection_rates[true_classes].shape) < rejection_rates[true_classes],
        JUNK,
        GOOD,
    )
    votes[::4, -1] = ABSTAIN
    label_model = quality.LabelModel.fit(
        *np.unique(votes, axis=0, return_counts=True), labellers
    )
    assert label_model.rejections == pytest.approx(rejection_rates, abs=0.03)
    assert np.mean((label_model.posterior(votes) > 0.5) == (true_classes == 0)) > 0.93


def test_held_out_predictions_match_labels(spark, sample, model):
    held_out_df = read_table(spark, sample, "documents").where("doc_id % 2 = 1")
    labels_df = read_table(spark, sample, "labels")
    scored_df = quality.score_quality(held_out_df, model).join(labels_df, "doc_id")
    keep_rates = scored_df.toPandas().groupby("quality").kept.mean()
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_scores_and_filters_edge_cases(spark, model):
    rng = Random(0)
    clean_text = random_text(rng, 10)
    # Deliberately corrupted: the spam starts only after a clean prefix.
    corrupted_text = f"{clean_text} {'spam ' * 200_000}"
    texts = [None, "", " \n", clean_text, random_text(rng, 20_000), corrupted_text]
    docs_df = documents(spark, [*enumerate(texts), (3, clean_text), (None, clean_text)])
    scores = rows_of(quality.score_quality(docs_df, model))
    assert [score for _, score, _ in scores[:3]] == [0, 0, 0]
    assert [kept for *_, kept in scores] == [
        False,
        False,
        False,
        True,
        True,
        True,
        False,
    ]
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and rows_of(filtered_df, "doc_id") == [
        (3,),
        (3,),
        (4,),
    ]


def test_clean_corpus_is_retained_and_training_sample_is_capped(spark, monkeypatch):
    rng = Random(0)
    sample_sizes = []
    original_fit = quality._fit_scorer

    def fit_spy(examples, targets):
        sample_sizes.append(len(targets))
        return original_fit(examples, targets)

    monkeypatch.setattr(quality, "_fit_scorer", fit_spy)
    docs_df = documents(spark, ((n, random_text(rng, 1 + n % 30)) for n in range(300)))
    fitted_model = quality.fit_quality_model(docs_df, max_training_documents=50)
    assert sample_sizes == [50]
    assert quality.drop_low_quality(docs_df, fitted_model).count() == 300


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert quality.quality_scores(spark, tmp_path).collect() == []
