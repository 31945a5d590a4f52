"""Tests for hierarchical language identification (family, then language) on unseen text."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.llm.corpus import create_df, with_clashing_columns
from tripledger.llm import language, queries
from tripledger.llm.svm import fit_svm

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic test languages. The first three share most of their syllables.
SYLLABLES = {
    "da": "ka lo ne ø",
    "sv": "ka lo ne ä",
    "nb": "ka lo ne hv",
    "it": "zi mo tta",
    "zz": "жи ва ро",
}


def generate_language_text(lang, seed, num_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    )


def predict_languages(spark, texts, model):
    documents_df = with_clashing_columns(
        create_df(spark, [(None, text) for text in texts]), "language"
    )
    return collect_rows(
        language.identify_language(documents_df, model).select("language.*")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_language_text(lang, i), lang)
        for lang in SYLLABLES
        for i in range(300 if lang == "da" else 20)
    ]
    rows += [rows[-1]] * 50 + [
        (None, None, "en"),
        (1, "123", "fr"),
        (2, "no label", None),
    ]
    return language.fit_language_model(
        with_clashing_columns(create_df(spark, rows, LABELLED_SCHEMA), "ticket"),
        per_language=40,
    )


def test_svm_maximizes_margin():
    vectors = [
        (np.array([0]), np.array([1.0], np.float32)),
        (np.array([1]), np.array([1.0], np.float32)),
    ]
    assert fit_svm(vectors, [1, -1], 3) == pytest.approx([0.8, -0.8, 0])


def test_distinguishes_languages_within_family(spark, model):
    assert (
        len(model.families.pairs) == 3 and len(model.languages["germanic"].pairs) == 3
    )
    predictions = predict_languages(
        spark, [generate_language_text(lang, 1000).upper() for lang in SYLLABLES], model
    )
    families = ["germanic", "germanic", "germanic", "romance", "zz"]
    assert [row[:2] for row in predictions] == list(
        zip(SYLLABLES, families, strict=True)
    )
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_classifies_long_text_without_truncation(spark, model):
    text = f"{generate_language_text('it', 1, 5000)} {generate_language_text('sv', 1, 100_000)}"
    assert [code for code, _, _ in predict_languages(spark, [text, text], model)] == [
        "sv",
        "sv",
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, [None, "", " 12 + ½ € 😀"], model)
        == [("und", None, 0.0)] * 3
    )
    assert predict_languages(spark, [], model) == []


def test_empty_or_single_language_training_set(spark):
    assert predict_languages(
        spark,
        ["text"],
        language.fit_language_model(create_df(spark, [], LABELLED_SCHEMA)),
    ) == [("und", None, 0.0)]
    english_model = language.fit_language_model(
        create_df(spark, [(1, "text", "en")], LABELLED_SCHEMA)
    )
    assert predict_languages(spark, ["другой"], english_model) == [
        ("en", "germanic", 1.0)
    ]


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    predictions_df = queries.predicted_languages(spark, f"{data_root}/sf0.01").filter(
        "held_out"
    )
    labelled_df = predictions_df.join(
        queries.read_table(spark, f"{data_root}/sf0.01", "documents"), "doc_id"
    )
    assert (
        labelled_df.agg(
            F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.97
    )
