"""Test language identification, including accuracy on held-out documents."""

import copy
import zlib

import numpy as np
import pytest

from cohortvalue.functions.frames import create_literal_table
from cohortvalue.llm.language import LanguageSettings, fit_language_model
from cohortvalue.llm.queries import language_identification
from tests.llm.support import (
    assert_extra_columns_preserved,
    add_conflicting_columns,
    make_corpus,
    read_rows,
)
from tests.support import assert_rows

FAST_SETTINGS = LanguageSettings(steps=60, max_training_rows=20)


@pytest.fixture(scope="module")
def labelled(spark):
    # Two synthetic languages, one with a single example, plus rows that training must ignore.
    rows = [("ka", f"kala maka taka {i} " * 9) for i in range(300)] + [
        ("ру", "жили были щуки " * 9)
    ]
    rows += [(None, "no label"), ("none", "123"), ("none", None)]
    return create_literal_table(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, FAST_SETTINGS)


def test_held_out_accuracy(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    rows = language_identification(spark, data_dir).collect()
    assert_rows(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels],
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_training_includes_rare_language_and_is_independent_of_partitioning(
    labelled, model
):
    assert model.languages == ("ka", "ру")
    retrained = fit_language_model(labelled.repartition(7), FAST_SETTINGS)
    assert all(
        np.array_equal(*pair)
        for pair in zip(model.network.weights, retrained.network.weights)
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    texts = [
        None,
        "",
        "12 ?! ½",
        "taka",
        "taka",
        "kala maka " * 500 + "жили были " * 80_000,
    ]
    result = model.predict(
        add_conflicting_columns(make_corpus(spark, texts), "score", "lang_pred")
    )
    rows = sorted(result.collect())
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "ka", "ka", "ру"]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[3].score == rows[
        4
    ].score
    assert_extra_columns_preserved(result)
    assert model.predict(make_corpus(spark, [])).isEmpty()


def test_prediction_matches_naive_forward_pass(spark, model):
    text = "Kala ŽILI были " * 14
    network = model.network
    scores = 0
    content = text.encode().lower()
    for start in range(0, len(content), model.window_bytes):
        window, responses = content[start : start + model.window_bytes], []
        for position in range(model.window_bytes):
            embeddings = np.ravel(
                [
                    network.embeddings[byte]
                    for byte in window[position : position + network.reach]
                ]
            )
            responses.append(embeddings @ network.filters[: len(embeddings)])
        features = np.maximum(np.max(responses, axis=0) + network.filter_bias, 0)
        exp_logits = np.exp(features @ network.output + network.output_bias)
        scores += exp_logits / exp_logits.sum() * len(window) / len(content)
    actual = model.predict(make_corpus(spark, [text])).select("lang_pred", "score")
    assert_rows(
        actual,
        [(model.languages[scores.argmax()], float(scores.max()))],
        tolerance=1e-5,
    )


def test_breaks_ties_by_language_sort_order(spark, model):
    tied_model = copy.deepcopy(model)
    tied_model.network.output[:] = tied_model.network.output_bias[:] = 0
    assert_rows(
        tied_model.predict(make_corpus(spark, ["жили"])).select("lang_pred", "score"),
        [("ka", 0.5)],
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    documents = make_corpus(spark, ["some text"])
    assert_rows(
        fit_language_model(documents, FAST_SETTINGS)
        .predict(documents)
        .select("lang_pred", "score"),
        [("und", 0)],
    )
