"""Tests for the toxicity classifier. The insults are synthetic test data."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm import gru, jobs, toxicity
from demandcast.llm.toxicity import (
    ToxicityModel,
    ToxicityOptions,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    assert_keeps_other_columns,
    count_by_value,
    documents,
    create_df,
    generate_text,
)
from tests.support import to_pandas, physical_plan

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ("nitwit", "dunderhead", "blockhead")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    texts = [
        f"{generate_text(n, n % 90)} {rng.choice(INSULTS) * (n % 4 == 0)} {generate_text(-n, 30)}"
        for n in range(400)
    ]
    return fit_toxicity(
        documents(spark, texts),
        create_df(spark, [(n, int(n % 4 == 0)) for n in range(400)], LABELS_SCHEMA),
    )


def scores(docs, model):
    return to_pandas(score_toxicity(docs, model).orderBy("doc_id")).toxicity


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    cache = gru.ForwardCache()
    base_loss = gru.forward(weights, inputs, cache) @ logit_grads
    weight_grads, input_grads = gru.backward(weights, cache, logit_grads)
    for values, gradient in [
        *((weights[name], weight_grads[name]) for name in weights),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            assert (
                gru.forward(weights, inputs) @ logit_grads - base_loss
            ) / 1e-6 == pytest.approx(gradient[index], abs=1e-4)
            values[index] -= 1e-6


def test_label_noise_dampens_gradients_of_mislabelled_examples():
    logits = np.array([-9.0, -1.0, 0.5, 9.0])
    is_toxic = np.array([True, True, False, False])

    def compute_loss(values):
        toxic_label_prob = 0.02 + 0.96 * gru.sigmoid(values)
        return -np.log(np.where(is_toxic, toxic_label_prob, 1 - toxic_label_prob))

    gradients = toxicity._loss_gradients(logits, is_toxic, 0.02)
    np.testing.assert_allclose(
        gradients,
        (compute_loss(logits + 1e-6) - compute_loss(logits)) / 1e-6,
        atol=1e-5,
    )
    assert np.abs(gradients[[0, 3]]).max() < 0.01
    np.testing.assert_allclose(
        toxicity._loss_gradients(logits, is_toxic, 0.0), gru.sigmoid(logits) - is_toxic
    )


def test_predicts_held_out_labels_without_leakage(spark, small_data, tmp_path):
    labels = jobs.read_table(spark, small_data, "labels")
    report = jobs.toxicity_report(spark, small_data)
    assert "Exchange" not in physical_plan(report)
    confusion = count_by_value(
        report.where("held_out").join(labels, "doc_id"), "toxic", "predicted"
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.8
    )

    flipped_label = (
        F.when(F.col("held_out"), 1 - F.col("toxic"))
        .otherwise(F.col("toxic"))
        .alias("toxic")
    )
    labels.join(report, "doc_id").select("doc_id", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    assert count_by_value(jobs.toxicity_report(spark, str(tmp_path))) == count_by_value(
        report
    )


def test_detects_insult_at_any_position_in_long_text(spark, model):
    words = generate_text(1000, 5000).split()
    texts = [
        " ".join([*words[:index], "NITWIT!", *words[index:]])
        for index in (0, 47, 48, 63, 64, 2500, 5000)
    ]
    doc_scores = scores(documents(spark, [" ".join(words), *texts]), model)
    assert doc_scores[0] < 0.5 < doc_scores[1:].min()


def test_character_features_generalize_to_unseen_spellings(spark, model):
    texts = [f"{generate_text(1001, 30)} {word}" for word in ("table", "dunderheads")]
    neutral_score, variant_score = scores(documents(spark, texts), model)
    assert variant_score > neutral_score


def test_save_load_round_trip_preserves_scores(odd_docs, model, folder):
    model.save(folder)
    reloaded = ToxicityModel.load(folder)
    assert count_by_value(score_toxicity(odd_docs, reloaded)) == count_by_value(
        score_toxicity(odd_docs.repartition(5), model)
    )


def test_text_over_byte_limit_is_excluded_from_training_but_scored(spark):
    texts = [f"{generate_text(n, 10)} {'nitwit' * (n % 2)}" for n in range(8)]
    docs = documents(spark, [*texts, " ".join(texts * 50)])
    labels = create_df(spark, [(n, n % 2) for n in range(9)], LABELS_SCHEMA)
    capped_options = ToxicityOptions(
        steps=3, max_example_bytes=len("".join(texts).encode())
    )
    capped_scores = scores(docs, fit_toxicity(docs, labels, capped_options))
    assert len(capped_scores) == 9
    assert capped_scores.equals(
        scores(
            docs,
            fit_toxicity(documents(spark, texts), labels, ToxicityOptions(steps=3)),
        )
    )
    assert not capped_scores.equals(
        scores(docs, fit_toxicity(docs, labels, ToxicityOptions(steps=3)))
    )


def test_handles_edge_case_rows(spark, odd_docs):
    labels = create_df(
        spark,
        [(None, 1), (1, 1), (2, 0), (4, None), (5, 0), (5, 1), (9, 0), (99, 1)],
        LABELS_SCHEMA,
    )
    scored_df = score_toxicity(
        odd_docs, fit_toxicity(odd_docs, labels, ToxicityOptions(steps=3))
    )
    assert scored_df.where(F.col("toxicity").between(0, 1)).count() == odd_docs.count()
    assert len(count_by_value(scored_df.where("doc_id IN (1, 2, 3)"), "toxicity")) == 1
    assert_keeps_other_columns(scored_df)


def test_model_fitted_without_labels_predicts_non_toxic(spark, odd_docs, no_docs):
    untrained_model = fit_toxicity(no_docs, create_df(spark, [], LABELS_SCHEMA))
    (score,) = set(scores(odd_docs, untrained_model))
    assert score < 0.5
    assert score_toxicity(no_docs, untrained_model).isEmpty()
