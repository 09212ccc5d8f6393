"""Tests that the character models match the reference Kneser-Ney model and classify held-out documents."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tartan.errors import InvalidSettings
from tartan.frames import dataframe_from_rows
from tartan.llm import kneser_ney, queries
from tartan.llm.language_id import LanguageIdentifier, train_language_identifier
from tests.llm import brute_force as brute
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

SCHEMA = "doc_id bigint, text string, lang string"
OTHER_SYLLABLES = "str pf ank ork wy zh ugh".split()
TRAINING_TEXTS = [generate_text(1, 200), "Ba, ko; 12 MI-tu!", "?"]


def fit_character_model(
    spark, order: int, ngrams_per_order: int
) -> kneser_ney.CharacterModel:
    texts_df = dataframe_from_rows(
        spark, "part int, text string", [(0, text) for text in TRAINING_TEXTS]
    )
    counts_df = spark.createDataFrame(
        kneser_ney.count_ngrams(texts_df, order)
        .withColumnRenamed("part", "model")
        .toArrow()
    )
    estimates_df = kneser_ney.estimate_probabilities(
        kneser_ney.with_lower_orders(counts_df, order), ngrams_per_order
    )
    return kneser_ney.CharacterModel.of(estimates_df.toArrow(), order)


def test_chunked_cross_entropy_matches_reference_model(spark, monkeypatch):
    model = fit_character_model(spark, 3, 10_000)
    reference_model = brute.fit_kneser_ney(TRAINING_TEXTS, 3, kneser_ney.ALPHABET_SIZE)
    texts = [generate_text(2, 30), "quux baßu", "b"]
    ngrams_by_text = [
        [f"  {text} "[start : start + 3] for start in range(len(text) + 1)]
        for text in texts
    ]
    expected = [
        -np.log2([*map(reference_model, ngrams)]).mean() for ngrams in ngrams_by_text
    ]
    monkeypatch.setattr(kneser_ney, "STEP_CHARS", 7)
    entropies, lengths = kneser_ney.cross_entropies(
        pa.array([None, *texts, "1 2"]), [model], 3
    )
    assert entropies[1:-1, 0] == pytest.approx(expected, rel=1e-5)
    assert lengths.tolist() == [0, *(len(text) + 1 for text in texts), 0]


def test_pruned_model_respects_size_limit_and_probabilities_sum_to_one(spark):
    model = fit_character_model(spark, 3, 25)
    assert all(len(table.keys) <= 25 for table in model.weights)
    for context in ("ba", " k", "qq"):
        ngrams = np.array(
            [
                [*map(ord, context), code_point]
                for code_point in range(kneser_ney.ALPHABET_SIZE)
            ],
            dtype=np.uint32,
        )
        assert model.probabilities(ngrams).sum() == pytest.approx(1, rel=1e-5)


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(spark, larger_dir):
    true_labels = dict(read_table_rows(larger_dir, columns=("doc_id", "lang")))
    predictions = queries.language_predictions(spark, larger_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == len(true_labels)
        and 150 < len(held_out) < 250
        and all(0 <= row.score <= 1 for row in predictions)
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.98
    )
    assert np.mean([row.rejected for row in predictions]) <= 0.01


def test_pruning_is_logged_and_accuracy_stays_high(spark, larger_dir, caplog):
    documents_df = queries.read_table(spark, larger_dir, "documents")
    identifier = train_language_identifier(
        documents_df.filter("doc_id % 5 > 0"), max_ngrams=1600
    )
    assert float(re.search(r"up to ([\d.]+)%", caplog.text)[1]) > 30
    predictions_df = (
        identifier.identify(documents_df.filter("doc_id % 5 = 0"))
        .join(documents_df, "doc_id")
        .select("lang", "lang_pred")
    )
    assert (
        np.mean([lang == predicted for lang, predicted in predictions_df.collect()])
        >= 0.98
    )


def test_rejects_unknown_languages_and_handles_edge_case_rows(spark, tmp_path):
    # One label in twenty is wrong on purpose.
    labelled = [
        (seed, generate_text(seed, 50), "aa" if seed % 10 else "bb")
        for seed in range(1000, 1400)
    ]
    labelled += [
        (seed, generate_text(seed, 50, OTHER_SYLLABLES), "bb")
        for seed in range(2000, 2400)
    ]
    labelled += [(*row, None) for row in make_edge_case_rows()] + [
        (300, "1234", "digits"),
        (301, None, "nothing"),
    ]
    identifier = train_language_identifier(documents(spark, labelled, SCHEMA))
    assert identifier.languages == ("aa", "bb")

    unknown_language_rows = [
        (50, "это совсем другой язык, которого модель не знает"),
        (51, "the quick fox jumps over it " * 9),
    ]
    documents_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            *unknown_language_rows,
            (52, generate_text(9, 30, OTHER_SYLLABLES).upper()),
        ],
    )
    predictions = identifier.identify(documents_df).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == documents_df.count()
    assert all(
        tuple(by_id[doc_id])[1:] == ("und", 0.0, None, True) for doc_id in (1, 2, 3, 4)
    )
    assert all(
        by_id[doc_id].rejected and by_id[doc_id].lang_pred in identifier.languages
        for doc_id in (6, 50, 51)
    )
    assert [
        (by_id[doc_id].lang_pred, by_id[doc_id].rejected) for doc_id in (5, 52)
    ] == [("aa", False), ("bb", False)]
    accepted_df = identifier.accepted(documents_df)
    assert accepted_df.columns == documents_df.columns and accepted_df.count() == sum(
        not row.rejected for row in predictions
    )

    identifier.save(spark, f"{tmp_path}/languages.json")
    loaded = LanguageIdentifier.load(spark, f"{tmp_path}/languages.json")
    assert loaded.identify(documents_df).collect() == predictions
    assert [row.doc_id for row in loaded.accepted(documents_df, ["bb"]).collect()] == [
        52
    ]
    with pytest.raises(InvalidSettings, match="not learned cc"):
        loaded.accepted(documents_df, ["bb", "cc"])


def test_predictions_minimize_reference_cross_entropy_and_ties_resolve_to_first_language(
    spark,
):
    training_texts = {
        "aa": generate_text(1, 300),
        "ab": generate_text(1, 300),
        "bb": generate_text(2, 300, OTHER_SYLLABLES),
    }
    models = {
        lang: brute.fit_kneser_ney([text], 2, kneser_ney.ALPHABET_SIZE)
        for lang, text in training_texts.items()
    }
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 1 + doc_id)} {generate_text(doc_id, 9 - doc_id, OTHER_SYLLABLES)}",
        )
        for doc_id in range(9)
    ]
    expected = []
    for doc_id, text in rows:
        ngrams = [f" {text} "[start : start + 2] for start in range(len(text) + 1)]
        cross_entropy, lang = min(
            (-np.log2([*map(model, ngrams)]).mean(), lang)
            for lang, model in models.items()
        )
        expected.append((doc_id, lang, pytest.approx(cross_entropy, rel=1e-5)))
    labelled_df = documents(
        spark, [(None, text, lang) for lang, text in training_texts.items()], SCHEMA
    )
    predictions_df = train_language_identifier(labelled_df, order=2).identify(
        documents(spark, rows)
    )
    assert (
        sorted(
            map(
                tuple,
                predictions_df.select("doc_id", "lang_pred", "cross_entropy").collect(),
            )
        )
        == expected
    )
    assert {lang for _, lang, _ in expected} == {"aa", "bb"}


@pytest.mark.parametrize(
    "labelled, expected", [([], "und"), ([(1, "one text", "aa")], "aa")]
)
def test_handles_empty_or_minimal_training_data(spark, labelled, expected):
    identifier = train_language_identifier(documents(spark, labelled, SCHEMA))
    assert [
        row.lang_pred
        for row in identifier.identify(documents(spark, [(1, "text")])).collect()
    ] == [expected]
    assert identifier.identify(documents(spark, [])).collect() == []
