"""Tests for the CNN toxicity classifier and threshold calibration. All insults are synthetic test data."""

import re

import numpy as np
import pyarrow as pa
import pytest

from secondbite.llm import queries, text_cnn
from secondbite.llm.text_cnn import TextCnnConfig
from secondbite.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_rows():
    return [
        (
            n,
            f"{generate_text(n, 30)} {'blockhead ' * (n % 4 == 0)}{generate_text(-n, 9)}",
        )
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (4, 1),
        (1, None),
        (None, 1),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_labelled_rows() + [(1, None), (None, "")])
    )
    return fit_toxicity(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        settings=TextCnnConfig(steps=300),
    )


def test_gradients_match_finite_differences():
    texts = pa.array([generate_text(n, 12, 20) for n in range(6)] + [""])
    labels = np.arange(7) % 2
    network = text_cnn.train(texts, labels, 0.5, TextCnnConfig(steps=3))
    network.filters = network.filters.astype(float)
    network.filter_bias = network.filter_bias.astype(float)
    offsets = text_cnn.hash_words(texts, network.settings.buckets).offsets
    embeddings = np.random.default_rng(0).standard_normal(
        (offsets[-1], network.settings.dimensions)
    )
    batch = embeddings, offsets, labels
    loss, dense_gradients, embedding_gradients = network.gradients(*batch)

    parameters = [network.filters, network.filter_bias, network.weights, network.bias]
    for parameter, gradient in zip(
        [*parameters, embeddings], [*dense_gradients, embedding_gradients]
    ):
        for idx in np.argsort(-np.abs(gradient), axis=None)[:5]:
            parameter.flat[idx] += 1e-7
            numerical_gradient = (network.gradients(*batch)[0] - loss) / 1e-7
            parameter.flat[idx] -= 1e-7
            assert numerical_gradient == pytest.approx(gradient.flat[idx], rel=1e-3)


def test_wide_filters_learn_word_order():
    def make_texts(seeds):
        phrases = ["off please buzz", "please buzz off"]
        return pa.array(
            [
                f"{generate_text(n, 4, 9)} {phrases[n % 2]} {generate_text(n + 1, 4, 9)}"
                for n in seeds
            ]
        )

    network = text_cnn.train(
        make_texts(range(400)), np.arange(400) % 2, 0.5, TextCnnConfig()
    )
    assert (
        (network.scores(make_texts(range(400, 600))) > 0.5) == np.arange(200) % 2
    ).mean() > 0.95


def test_batch_scores_match_individual_scores(model):
    texts = [
        "blockhead",
        None,
        "",
        generate_text(1, 100_000) + " «Blockhead»!",
        generate_text(2, 5),
    ]
    batch_scores = model.network.scores(pa.array(texts))
    individual_scores = [
        model.network.scores(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert batch_scores == pytest.approx(individual_scores, rel=1e-4)
    assert (batch_scores > 0.3).tolist() == [True, False, False, True, False]


def test_scores_and_filters_edge_case_rows(spark, model):
    toxic_rows = [(30, "you blockhead"), (30, "you blockhead"), (None, "BLOCKHEAD.")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows() + toxic_rows)
    )
    rows = score_toxicity(docs_df, model).collect()
    assert sort_rows([row.doc_id] for row in rows if row.rejected) == [
        (30,),
        (30,),
        (None,),
    ]
    assert len({row.score for row in rows if row.doc_id in (1, 2, 3)}) == 1
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert sort_rows(drop_toxic(docs_df, model).collect()) == sort_rows(
        row for row in docs_df.collect() if row[:2] not in toxic_rows
    )


def test_calibrates_thresholds_per_language(spark):
    counts = [
        *[("en", 5, 0, 100), ("en", 90, 1, 30)],
        *[("fr", 60, 0, 100), ("fr", 80, 1, 30)],
        *[("de", 2, 0, 100), ("de", 10, 1, 30)],
        *[("es", 2, 0, 100), ("es", 10, 1, 3), (None, 99, 1, 50), (None, 0, 0, 50)],
    ]
    counts_df = spark.createDataFrame(
        counts, "lang string, step long, toxic int, count long"
    )
    thresholds_df, pooled_threshold = calibrate_thresholds(counts_df, 0.3)
    assert dict(thresholds_df.collect()) == {"en": 0.3, "fr": 0.61, "de": 0.1}
    assert pooled_threshold == 0.61


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    samples = []

    def train_spy(texts, *args):
        samples.append(texts)
        return text_cnn.train(texts, *args)

    monkeypatch.setattr("secondbite.llm.toxicity.train", train_spy)
    docs_df = create_documents_df(spark, make_labelled_rows() * 2)
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(400)], LABELS_SCHEMA
    )
    fit_toxicity(
        docs_df,
        labels_df,
        sample_rows=40,
        sample_bytes=6000,
        settings=TextCnnConfig(steps=1),
    )
    assert (
        10 < len(samples[0]) <= 40
        and sum(len(t.as_py().encode()) for t in samples[0]) <= 6000
    )


def test_untrained_model_rejects_nothing_and_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    untrained_model = fit_toxicity(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert drop_toxic(
        create_documents_df(spark, make_edge_case_rows()), untrained_model
    ).count() == len(make_edge_case_rows())
    assert score_toxicity(empty_df, untrained_model).collect() == []


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labelled_df = queries.read_documents(spark, folder).join(
        queries.labels(spark, folder), "doc_id"
    )
    scores_pdf = (
        queries.toxicity_scores(spark, folder).join(labelled_df, "doc_id").toPandas()
    )
    scores_pdf["word"] = [
        set(re.findall(r"\w+", text.lower())) for text in scores_pdf.text
    ]
    word_stats = (
        scores_pdf[["word", "toxic"]]
        .explode("word")
        .groupby("word")
        .toxic.agg(["mean", "size"])
    )
    toxic_words = set(word_stats.query("mean > 0.8 and size >= 5").index)
    holdout_pdf = scores_pdf[scores_pdf.held_out]

    assert (holdout_pdf.predicted == holdout_pdf.toxic).mean() > 0.99
    assert holdout_pdf[holdout_pdf.toxic == 0].predicted.mean() < 0.01
    # A few texts labelled toxic contain no word predictive of toxicity, so exclude them from the recall check.
    detectable_pdf = holdout_pdf[
        (holdout_pdf.toxic == 1) & ~holdout_pdf.word.map(toxic_words.isdisjoint)
    ]
    assert (
        len(detectable_pdf) > 0.9 * holdout_pdf.toxic.sum()
        and detectable_pdf.predicted.mean() > 0.98
    )
