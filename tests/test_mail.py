"""Tests for stemming, term features and spam models. All messages are synthetic."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberloom.functions.stemming import (
    COMPOUND_SUFFIXES,
    DERIVATIONAL_SUFFIXES,
    FINAL_SUFFIXES,
    PLURAL_SUFFIXES,
    stem,
)
from emberloom.jobs import mail as jobs
from emberloom.operators.term_models import load_term_model, term_svm_fit
from emberloom.operators.terms import Vocabulary, stem_corpus
from emberloom.plans import mail
from emberloom.plans.inputs import theta_sql
from emberloom.sources.parameters import load_theta, create_parameter_table
from emberloom.sources.tables import load_table, create_small_df
from tests.exact import minimize_hinge_objective
from tests.support import (
    columns,
    get_latest_run,
    rows,
    run_sql,
    write_file,
    read_output_lines,
)
from tests.warehouse import write_warehouse

# word:stem pairs that together cover every stemming rule.
STEMMING_CASES = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre
    plastered:plaster bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl
    sized:size hopping:hop tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail filing:file
    happy:happi sky:sky relational:relat conditional:condit rational:ration valency:valenc
    hesitancy:hesit digitizer:digit possibly:possibl radically:radic differently:differ vilely:vile
    analogously:analog vietnamization:vietnam predication:predic operator:oper feudalism:feudal
    decisiveness:decis hopefulness:hope callousness:callous formality:formal sensitivity:sensit
    sensibility:sensibl apology:apolog triplicate:triplic formative:form formalize:formal
    electricity:electr electrical:electr goodness:good revival:reviv allowance:allow inference:infer
    airliner:airlin gyroscopic:gyroscop adjustable:adjust defensible:defens irritant:irrit
    replacement:replac adjustment:adjust dependent:depend adoption:adopt opinion:opinion
    homologou:homolog communism:commun activate:activ angularity:angular homologous:homolog
    effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas controlling:control
    roll:roll agreement:agreement snowing:snow saying:sai syzygy:syzygi as:as ies:i
    dollarnumber:dollarnumb generalizations:gener oscillators:oscil
"""


def test_known_stems():
    expected = dict(pair.split(":") for pair in STEMMING_CASES.split())
    assert {word: stem(word) for word in expected} == expected


@given(st.text("abdegilnostuyz", min_size=1))
def test_stem_is_nonempty_and_no_longer_than_input(word):
    assert 0 < len(stem(word)) <= len(word)


def test_stemmer_matches_sql_for_all_suffix_pairs(spark, tmp_path):
    roots = [
        "",
        "y",
        "ay",
        "byy",
        "hop",
        "hopp",
        "fail",
        "fizz",
        "snow",
        "str",
        "contr",
        "motor",
    ]
    suffixes = ["", "e", "y", "ll", "ed", "eed", "ing", "at", "bl", "iz", "t"]
    suffixes += [
        *PLURAL_SUFFIXES,
        *COMPOUND_SUFFIXES,
        *DERIVATIONAL_SUFFIXES,
        *FINAL_SUFFIXES,
    ]
    body = " ".join(map("".join, itertools.product(roots, suffixes, suffixes)))
    data_dir = write_warehouse(tmp_path, {"mail_messages": [(1, "train", 0, body)]})
    sql_stems = {
        row["word"]: row["stem"] for row in run_sql(mail.MAIL_STEMS_SQL, data_dir)
    }
    assert [word for word in body.split() if stem(word) != sql_stems[word]] == []


def test_tokenizer_inserts_unpadded_placeholders_and_strips_non_ascii(spark):
    body = "Pay $100 at <b>http://x.example/1</b> na\tïve, é sam@x.example"
    result_df = stem_corpus(create_small_df(spark, "body string", [(body,)]), "body")
    expected_words = ["pay", "dollarnumber", "at", "httpaddr", "nave", "emailaddr"]
    assert rows(result_df.drop("stem")) == list(enumerate(expected_words))


def _tokenize(body):
    text = (body or "").lower()
    for pattern, placeholder in [
        (r"<[^<>]+>", " "),
        (r"[0-9]+", "number"),
        (r"https?://\S*", "httpaddr"),
        (r"\S+@\S+", "emailaddr"),
        (r"[$]+", "dollar"),
    ]:
        text = re.sub(pattern, placeholder, text, flags=re.ASCII)
    tokens = re.split(r"""[ \n\r@$/#.\-:&*+=\[\]?!(){},'">_<;%]""", text)
    return [word for token in tokens if (word := re.sub("[^a-z0-9]", "", token))]


@pytest.fixture
def vocabulary_lines(data_dir):
    records = run_sql(
        "SELECT line FROM side_lists WHERE list_name = 'vocabulary'", data_dir
    )
    return [record["line"] for record in records]


@pytest.fixture
def messages(data_dir, vocabulary_lines):
    """Return all messages in ID order, with their tokens and in-vocabulary term IDs."""
    term_id_by_stem = {
        line.split("\t")[1]: int(line.split("\t")[0]) for line in vocabulary_lines
    }
    records = run_sql("FROM mail_messages ORDER BY message_id", data_dir)
    for message in records:
        message["words"] = _tokenize(message["body"])
        message["terms"] = [
            term_id_by_stem[term]
            for term in map(stem, message["words"])
            if term in term_id_by_stem
        ]
    return records


def _build_presence_matrix(messages, vocab_size):
    matrix = np.zeros((len(messages), vocab_size + 1))
    for row, message in zip(matrix, messages):
        row[message["terms"]] = 1
    return matrix[:, 1:]


def test_mail_stems_match_reference(spark, data_dir, messages):
    assert rows(mail.mail_stems(spark, data_dir)) == [
        (message["message_id"], pos, word, stem(word))
        for message in messages
        for pos, word in enumerate(message["words"])
    ]


def test_term_positions(spark, data_dir, messages):
    result = rows(mail.mail_term_positions(spark, data_dir))
    words_by_message = {message["message_id"]: message["words"] for message in messages}
    assert [row[3] for row in result] == [
        term_id for message in messages for term_id in message["terms"]
    ]
    assert all(
        words_by_message[message_id][pos] == word for message_id, pos, word, _ in result
    )


def test_vocabulary_keeps_most_frequent_stems(spark, data_dir, messages, output):
    counts = Counter(
        stem(word)
        for message in messages
        if message["split"] == "train"
        for word in message["words"]
    )
    vocab_size = len(counts) // 2
    top_terms = sorted(
        sorted(counts, key=lambda term: (counts[term], term))[-vocab_size:]
    )
    result_df = mail.mail_vocabulary(spark, data_dir, output, vocab_size)
    assert rows(result_df) == [
        (term_id, term, counts[term]) for term_id, term in enumerate(top_terms, 1)
    ]
    output_lines = read_output_lines(get_latest_run(spark, output), "vocabulary")
    assert output_lines == [
        f"{term_id}\t{term}" for term_id, term in enumerate(top_terms, 1)
    ]


def test_term_features(
    spark, data_dir, messages, vocabulary_lines, tmp_path, either_way
):
    vocabulary_path = write_file(tmp_path / "vocabulary.txt", *vocabulary_lines)
    result_df = jobs.encode_messages(
        load_table(spark, data_dir, "mail_messages"), vocabulary_path, None
    )
    assert rows(result_df) == [
        (message["message_id"], message["terms"], sorted(set(message["terms"])))
        for message in messages
    ]


def test_stored_model_scores_match_reference(spark, data_dir, messages):
    theta = np.array(run_sql(theta_sql("spam"), data_dir)[0]["theta"])
    margins = _build_presence_matrix(messages, len(theta) - 1) @ theta[1:] + theta[0]
    result = columns(mail.spam_scoring(spark, data_dir), "message_id")
    assert result["margin"] == pytest.approx(margins, abs=1e-10)
    assert result["prediction"].tolist() == (margins >= 0).tolist()


@pytest.mark.parametrize("ids", [[1], [1, 2, 3], [1, 3], [1, 1]])
def test_load_term_model_rejects_mismatched_vocabulary(spark, ids):
    vocabulary_df = create_small_df(
        spark, "id bigint, text string", list(zip(ids, "abc"))
    )
    with pytest.raises(ValueError):
        load_term_model(
            create_parameter_table(spark, {"spam": np.ones(3)}),
            "spam",
            Vocabulary(vocabulary_df),
        )


def test_top_terms_match_exact_solution(spark, data_dir, messages, vocabulary_lines):
    train_messages = [
        message
        for message in messages
        if message["split"] == "train" and message["is_spam"] in (0, 1)
    ]
    labels = np.array([message["is_spam"] for message in train_messages])
    exact_theta = minimize_hinge_objective(
        _build_presence_matrix(train_messages, len(vocabulary_lines)), labels, 0.1
    )
    result = columns(mail.spam_top_terms(spark, data_dir), "place")
    assert result["weight"].tolist() == sorted(result["weight"], reverse=True)
    assert result["weight"] == pytest.approx(exact_theta[result["term_id"]], abs=0.02)
    assert (
        np.delete(exact_theta, [0, *result["term_id"]]).max(initial=-np.inf)
        <= result["weight"][-1] + 0.02
    )


def test_term_svm_weights_match_exact_solution(spark):
    rng = np.random.default_rng(0)
    presence = rng.uniform(size=(300, 12)) < np.linspace(0.02, 0.4, 12)
    labels = (presence @ rng.normal(size=12) + rng.normal(0, 0.5, 300) > 0).astype(int)
    train_rows = [
        ((np.flatnonzero(row) + 1).tolist(), label)
        for row, label in zip(presence, labels)
    ]
    theta = term_svm_fit(
        create_small_df(spark, "term_ids array<int>, target int", train_rows), 12
    )
    assert theta == pytest.approx(
        minimize_hinge_objective(presence / 1.0, labels, 0.1), abs=0.02
    )


@pytest.mark.parametrize("size", [1899, 40_000])
def test_term_svm_fit_is_independent_of_broadcast_threshold(spark, request, size):
    rng = np.random.default_rng(0)
    term_ids = np.sort(rng.choice(size, min(size, 3500), replace=False)) + 1
    presence = rng.uniform(size=(400, len(term_ids))) < 3 / (
        5 + np.arange(len(term_ids))
    )
    labels = (presence @ rng.normal(size=len(term_ids)) > 0).astype(int)
    # The weights lie in the span of the document vectors, so solve exactly in that small subspace.
    basis = np.linalg.qr(presence.T / 1.0)[0]
    exact_weights = basis @ minimize_hinge_objective(presence @ basis, labels, 0.1)[1:]
    train_rows = [
        (term_ids[row].tolist(), label) for row, label in zip(presence, labels)
    ]
    documents_df = create_small_df(spark, "term_ids array<int>, target int", train_rows)
    theta = term_svm_fit(documents_df, size)
    assert theta[term_ids] == pytest.approx(exact_weights, abs=0.02)
    request.getfixturevalue("no_broadcast")
    assert term_svm_fit(documents_df, size) == pytest.approx(theta, abs=1e-9)


def test_duplicate_rows_are_encoded_independently(spark, either_way):
    vocabulary = Vocabulary(
        create_small_df(spark, "id bigint, text string", [(1, "cat"), (2, "dog")])
    )
    input_rows = [(1, "cat"), (1, "cat"), (1, "dog cat"), (None, None)]
    assert rows(
        vocabulary.encode(
            create_small_df(spark, "n int, body string", input_rows), "body"
        )
    ) == [
        (None, [], []),
        *[(1, [1], [1])] * 2,
        (1, [2, 1], [1, 2]),
    ]


def test_trained_spam_filter_classifies_held_out_messages(
    spark, data_dir, messages, vocabulary_lines, tmp_path, output
):
    vocabulary_path = write_file(tmp_path / "vocabulary.txt", *vocabulary_lines)
    predictions_df = jobs.train_spam_filter(
        load_table(spark, data_dir, "mail_messages"), vocabulary_path, output
    )
    result = columns(predictions_df, "message_id")
    run = get_latest_run(spark, output)
    theta = load_theta(run.read_table("model"), "spam")
    presence = _build_presence_matrix(messages, len(vocabulary_lines))
    assert result["term_count"].tolist() == presence.sum(axis=1).tolist()
    assert result["margin"] == pytest.approx(presence @ theta[1:] + theta[0], abs=1e-10)
    is_correct = [
        record["is_spam"] == prediction
        for record, prediction in zip(messages, result["prediction"])
        if record["split"] == "test" and record["is_spam"] is not None
    ]
    assert run.figures["test_accuracy_pct"] == pytest.approx(100 * np.mean(is_correct))
    train_count = sum(record["split"] == "train" for record in messages)
    assert np.mean(is_correct) >= (0.9 if train_count >= 2500 else 0.8)
    assert (
        list(run.figures["spam_terms"].values()) == sorted(theta[1:], reverse=True)[:15]
    )

    message_index, message = next(
        pair for pair in enumerate(messages) if pair[1]["terms"]
    )
    write_file(tmp_path / "new" / "letter.txt", message["body"])
    mail_dir = str(tmp_path / "new")
    ((_, margin, _),) = rows(
        jobs.classify_mail_folder(
            spark, mail_dir, vocabulary_path, run.path("model"), None
        )
    )
    assert margin == pytest.approx(result["margin"][message_index])


def test_load_mail_folder_returns_one_row_per_file(spark, tmp_path, output):
    write_file(tmp_path / "mail" / "-12.txt", "Grüße\r", "")
    write_file(tmp_path / "mail" / "draft.txt", "x")
    result_df = jobs.load_mail_folder(spark, str(tmp_path / "mail"), output)
    assert rows(result_df) == [
        (None, "draft.txt", "x\n", 2),
        (-12, "-12.txt", "Grüße\r\n\n", 10),
    ]
