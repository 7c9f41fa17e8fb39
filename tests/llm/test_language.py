"""Tests for language identification on synthetic languages and held-out supplied documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberloom.llm.language import declared_language, identify_languages
from emberloom.llm.letter_model import fit_trigram_model
from emberloom.llm.queries import corpus_languages, read_table
from tests.llm.corpus import (
    SYLLABLES,
    generate_text,
    read_table_rows,
    create_df,
    with_extra_columns,
)
from tests.support import records, rows

TEXT_SCHEMA = "id bigint, text string, site string, stated string"
# An ambiguous word with roughly the same frequency in every synthetic language.
SHARED = "mv"


@pytest.fixture(scope="module")
def model(spark):
    train_rows = [
        (generate_text(seed, 3000, lang)[:9000], lang)
        for seed, lang in enumerate(SYLLABLES)
    ]
    train_rows += [(f"{SHARED} " * 300, lang) for lang in SYLLABLES]
    train_rows += [(None, "en"), ("unlabelled", None), ("123", "xx")]
    return fit_trigram_model(create_df(spark, "text string, lang string", train_rows))


def predict_languages(spark, model, input_rows: list[tuple]) -> list[dict]:
    df = create_df(
        spark, TEXT_SCHEMA, [(row_id, *row) for row_id, row in enumerate(input_rows)]
    )
    predictions = records(identify_languages(df, model, F.col("site"), F.col("stated")))
    return sorted(predictions, key=lambda row: row["id"])


def test_each_metadata_signal_resolves_ambiguous_text(spark, model, either_way):
    cases = [
        ((SHARED, "a.one.com", None), "de"),
        ((SHARED, "new.two.com", None), "fr"),
        ((SHARED, "new.new.xx", None), "en"),
        ((SHARED, "new.fr", None), "fr"),
        ((SHARED, "new.at", None), "de"),
        ((SHARED, "new.org", "en"), "en"),
        ((generate_text(0, 40, "fr"), "a.one.com", "de"), "fr"),
    ]
    sites = {"de": "a.one.com", "fr": "b.two.com", "en": "c.three.xx"}
    background_rows = [
        (generate_text(seed, 30, lang), site, lang)
        for lang, site in sites.items()
        for seed in range(40)
    ]
    predictions = predict_languages(
        spark, model, [case for case, _ in cases] + background_rows
    )
    expected = [lang for _, lang in cases] + [lang for *_, lang in background_rows]
    assert [row["language"] for row in predictions] == expected
    assert all(row["accepted"] for row in predictions)


def test_constant_declared_language_is_uninformative(spark, model):
    background_rows = [
        (generate_text(seed, 30, lang), None, "en")
        for lang in SYLLABLES
        for seed in range(300)
    ]
    assert not predict_languages(
        spark, model, [(SHARED, None, "en"), *background_rows]
    )[0]["accepted"]


def test_posterior_uses_smoothed_leave_one_out_prior(spark, model):
    input_rows = [
        (SHARED, "a.x.com", None),
        (generate_text(1, 50, "de"), "a.x.com", None),
    ]
    input_rows += [
        (generate_text(2, 50, "fr"), "b.x.com", None),
        (generate_text(3, 50), "y.com", None),
    ]
    df = create_df(
        spark,
        "id int, text string",
        [(row_id, row[0]) for row_id, row in enumerate(input_rows)],
    )
    probs = np.exp(
        [row[1] for row in rows(df.select("id", model.log_likelihoods("text")))]
    )
    probs /= probs.sum(axis=1, keepdims=True)
    prior = (probs.sum(axis=0) + 1) / 8
    for peer_probs in probs[1:], probs[1:3], probs[1:2]:
        prior = (peer_probs.sum(axis=0) + 10 * prior) / (len(peer_probs) + 10)
    posterior = probs[0] * (0.99 * prior + 0.01 / 4)
    confidence = predict_languages(spark, model, input_rows)[0]["confidence"]
    assert confidence == pytest.approx(posterior.max() / posterior.sum())


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    long_text = f"{generate_text(1, 5000)} {generate_text(2, 100_000, 'de')}"
    input_rows = [(1, None), (2, ""), (3, "12 + 34 = ?"), (4, "Это совсем другой язык")]
    input_rows += (
        [(5, long_text)]
        + [(6, generate_text(3, 30, "fr").upper())] * 2
        + [(None, generate_text(4, 30))]
    )
    df = create_df(spark, "id bigint, text string", input_rows)
    df = with_extra_columns(df, "language", "host", "vote", "row", "posterior")
    result_df = identify_languages(df, model)
    assert model.classes == ("de", "en", "fr", "und")
    assert rows(
        result_df.filter("host = 'host'").select("id", "language", "accepted")
    ) == [
        (None, "en", True),
        *[(row_id, "und", False) for row_id in (1, 2, 3, 4)],
        (5, "de", True),
        *[(6, "fr", True)] * 2,
    ]
    assert identify_languages(df.limit(0), model).count() == 0


def test_rejects_tied_and_untrained_predictions(spark):
    train_df = create_df(
        spark, "text string, lang string", [("same", "zz"), ("same", "aa")]
    )
    tied = predict_languages(
        spark, fit_trigram_model(train_df), [("same", None, None)]
    )[0]
    assert (tied["language"], tied["accepted"]) == ("aa", False)
    untrained = predict_languages(
        spark, fit_trigram_model(train_df.limit(0)), [("same", None, "aa")]
    )[0]
    assert (untrained["language"], untrained["accepted"]) == ("und", False)


def test_parses_declared_language_from_html(spark):
    expected_by_html = {
        "<HTML class=x LANG='DE-at'>": "de",
        '<html xml:lang="fr">': "fr",
        '<html><meta content="es" http-equiv="Content-Language">': "es",
        '<html lang=""><p lang="en">': None,
        None: None,
    }
    df = create_df(spark, "html string", [(page,) for page in expected_by_html])
    assert dict(rows(df.select("html", declared_language("html")))) == expected_by_html


def test_classifies_held_out_documents_accurately(spark, supplied):
    docs_df = read_table(spark, supplied, "documents")
    is_held_out = F.xxhash64("text") % 2 == 0
    trained_model = fit_trigram_model(docs_df.filter(~is_held_out))
    predictions = records(
        identify_languages(docs_df.filter(is_held_out), trained_model, F.col("source"))
    )
    assert (
        np.mean(
            [row["language"] == row["lang"] and row["accepted"] for row in predictions]
        )
        > 0.98
    )


def test_assigns_language_to_every_supplied_page_and_document(spark, supplied):
    predictions = records(corpus_languages(spark, supplied))
    for table_name, id_column in ("pages", "page_id"), ("documents", "doc_id"):
        ids = sorted(
            row[id_column] for row in predictions if row[id_column] is not None
        )
        assert ids == sorted(
            row[id_column] for row in read_table_rows(supplied, table_name)
        )
    assert (
        np.mean(
            [
                row["language"] == row["declared"]
                for row in predictions
                if row["declared"]
            ]
        )
        > 0.95
    )
