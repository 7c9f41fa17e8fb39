"""The window network, and the pseudo-likelihood of documents under it."""

import random
import sys
import tracemalloc
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest

from emberloom.llm import likelihood as module
from emberloom.llm.likelihood import (
    Lexicon,
    MaskedModel,
    score_documents,
    train_masked_model,
)
from emberloom.llm.queries import document_likelihoods, read_table
from emberloom.llm.tasks import sum_over_tasks
from emberloom.llm.window_network import WindowNetwork
from tests.llm.corpus import documents, read_table_rows, with_extra_columns
from tests.support import records, rows


def generate_sentences(seed: int, count: int = 40) -> str:
    """Made-up pairs of words, in which either word gives the other away."""
    return " ".join(
        f"ask{n} reply{n}" for n in random.Random(seed).choices(range(12), k=count)
    )


def reference_tokenize(lexicon: Lexicon, word: bytes) -> list[int]:
    frequent = lexicon.frequent.cast(pa.binary()).to_pylist()
    pieces = lexicon.pieces.to_pylist()
    if word in frequent:
        return [512 + len(pieces) + frequent.index(word)]
    spelled, tokens = [*word[:-1], 256 + word[-1]], []
    for start in range(0, len(word), 3):
        piece = spelled[start : start + 3]
        code = (len(piece) << 27) + sum(
            byte << shift for byte, shift in zip(piece, (18, 9, 0))
        )
        tokens += [512 + pieces.index(code)] if code in pieces else piece
    return tokens


def reference_score(model: MaskedModel, text: str) -> float:
    """The pseudo-likelihood, one hidden token at a time."""
    network = model.network
    reach = model.network.reach
    layers = network.layers(model.weights.astype(float))
    words = text.encode().split()
    tokens = [
        token for word in words for token in reference_tokenize(model.lexicon, word)
    ]
    padded = [network.tokens] * reach + tokens + [network.tokens] * reach
    total = 0.0
    for place, token in enumerate(tokens):
        window = (
            padded[place : place + reach]
            + padded[place + reach + 1 : place + 2 * reach + 1]
        )
        hidden = np.tanh(
            layers.embeddings[window].ravel() @ layers.hidden + layers.hidden_bias
        )
        group, member = divmod(token, network.classes)
        classes = hidden @ layers.classes + layers.class_bias
        members = hidden @ layers.members[group] + layers.member_bias[group]
        total += classes[group] - np.logaddexp.reduce(classes)
        total += members[member] - np.logaddexp.reduce(members)
    return total


@pytest.fixture(scope="module")
def model(spark):
    corpus = [(n, generate_sentences(n)) for n in range(1500)] + [(None, None), (1, "")]
    corpus += [(-n, f"rare{n}x") for n in range(100)]
    network = WindowNetwork(classes=17)
    return train_masked_model(
        documents(spark, corpus), network, 1.0, learning_rate=0.05
    )


def test_the_gradient_matches_finite_differences():
    network = WindowNetwork(3, 2, 2, 3)
    draw = np.random.default_rng(0)
    weights = draw.normal(size=len(network.initial_weights(np.ones(9), 0)))
    row, places = network.lay_out(draw.integers(9, size=30), np.array([1, 0, 20, 9]))

    def cost(point: np.ndarray) -> float:
        return -network.log_probabilities(point, row, places).mean()

    nudges = 1e-6 * np.eye(len(weights))
    slopes = [
        (cost(weights + nudge) - cost(weights - nudge)) / 2e-6 for nudge in nudges
    ]
    assert network.gradient(weights, row, places) == pytest.approx(slopes, abs=1e-7)


def test_the_gradient_of_a_large_batch_is_the_mean_of_its_parts():
    network = WindowNetwork(3, 2, 2, 3)
    draw = np.random.default_rng(0)
    weights = draw.normal(size=len(network.initial_weights(np.ones(9), 0)))
    row, places = network.lay_out(draw.integers(9, size=3000), np.array([3000]))
    parts = [network.gradient(weights, row, part) for part in np.split(places, 100)]
    assert network.gradient(weights, row, places) == pytest.approx(
        np.mean(parts, axis=0)
    )


@pytest.mark.parametrize("embedding_width", [3, 4])
def test_training_takes_plain_adam_steps(embedding_width):
    network = WindowNetwork(3, 2, embedding_width, 3)
    draw = np.random.default_rng(0)
    start = draw.normal(size=len(network.initial_weights(np.ones(9), 0)))
    row, places = network.lay_out(draw.integers(9, size=6000), np.array([6000]))
    batches = [(row, part) for part in np.split(places, 2)]

    def cost(point: np.ndarray, batch: tuple) -> float:
        return -network.log_probabilities(point, *batch).mean()

    point, drift, spread = start, 0, 0
    for step, batch in enumerate(batches, 1):
        nudges = 1e-5 * np.eye(len(point))
        rises = [
            cost(point + nudge, batch) - cost(point - nudge, batch) for nudge in nudges
        ]
        slopes = np.array(rises) / 2e-5
        drift = 0.9 * drift + 0.1 * slopes
        spread = 0.999 * spread + 0.001 * slopes**2
        unbiased = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        point = point - unbiased * drift / (np.sqrt(spread) + 1e-6)
    assert network.train(start, batches, 0.01) == (pytest.approx(point, abs=1e-7), 6000)


def test_training_steps_share_one_gradient():
    network = WindowNetwork(200)
    draw = np.random.default_rng(0)
    weights = network.initial_weights(np.ones(network.tokens), 0)
    batch = network.lay_out(draw.integers(network.tokens, size=100), np.array([100]))
    tracemalloc.start()
    network.train(weights, [batch] * 3, 0.01)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The new weights, the gradient and Adam's two averages.
    assert peak < 4.5 * weights.nbytes


def test_extreme_weights_give_finite_scores():
    network = WindowNetwork(3, 2, 2, 3)
    draw = np.random.default_rng(0)
    weights = draw.normal(0, 500, len(network.initial_weights(np.ones(9), 0))).astype(
        np.float32
    )
    batch = network.lay_out(draw.integers(9, size=100), np.array([100]))
    assert np.isfinite(network.log_probabilities(weights, *batch)).all()


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("target", [0, 4, 8])
@pytest.mark.parametrize(
    "scores",
    [
        (1, 2, 3),
        (0, 70, 500),
        (0, 59, 61),
        (0, -70, -500),
        (-29, -58, -500),
        (-500,) * 3,
    ],
)
def test_scores_are_bounded_on_both_sides(scores, target):
    network = WindowNetwork(3, 2, 2, 3)
    weights = network.initial_weights(np.ones(9), 0)
    layers = network.layers(weights)
    layers.class_bias[:] = layers.member_bias[:] = scores
    bounded = np.clip(scores, -60.0, 60.0)
    shares = bounded - np.logaddexp.reduce(bounded)
    found = network.log_probabilities(
        weights, *network.lay_out(np.array([target]), np.array([1]))
    )
    assert found == pytest.approx(
        [shares[target // 3] + shares[target % 3]], rel=1e-6, abs=1e-5
    )


def test_ordinary_scores_are_not_searched_for_extremes():
    network = WindowNetwork(100)
    draw = np.random.default_rng(0)
    searched = []
    weights = network.initial_weights(np.ones(network.tokens), 0)
    batch = network.lay_out(draw.integers(network.tokens, size=5000), np.array([5000]))

    def record(_frame: object, event: str, method: object) -> None:
        owner = getattr(method, "__self__", None)
        if event == "c_call" and isinstance(owner, np.ndarray):
            searched.append(owner.size * (method.__name__ in ("min", "max", "clip")))

    before = sys.getprofile()
    sys.setprofile(record)
    try:
        network.log_probabilities(network.train(weights, [batch], 0.01)[0], *batch)
    finally:
        sys.setprofile(before)
    # Training and scoring each look at two numbers for a place's class, and two for its member.
    assert sum(searched) <= 8 * 5000


def test_the_probabilities_of_a_hidden_token_add_up_to_one(model):
    network = model.network
    texts = np.array([[260, token, 270] for token in range(network.tokens)])
    row, places = network.lay_out(texts.ravel(), np.full(len(texts), 3))
    scores = network.log_probabilities(model.weights, row, places[1::3])
    assert np.exp(scores).sum() == pytest.approx(1, abs=1e-5)


def test_held_out_text_is_predicted_from_both_sides(spark, model):
    fluent = generate_sentences(-1, 200)
    # Both corrupted texts are made up for the test.
    shuffled = " ".join(random.Random(0).sample(fluent.split(), 400))
    texts = [fluent, shuffled, "qzj#v wkkpf7 " * 50]
    scored = rows(score_documents(documents(spark, list(enumerate(texts))), model))
    perplexities = [row[-2] for row in scored]
    # From one side alone, every other word would be one of 12: a perplexity of 3.46.
    assert perplexities[0] < 1.5 and 20 < perplexities[1] < perplexities[2]


def test_scores_equal_those_of_one_word_at_a_time(spark, model):
    texts = [
        generate_sentences(7),
        " ASK1\treply1\n",
        "ask2",
        "né ask3 rare99x ?",
        "reply5 ask5",
    ]
    scored = rows(score_documents(documents(spark, list(enumerate(texts))), model))
    for text, (_, _, total, n_tokens, perplexity, bits) in zip(
        texts, scored, strict=True
    ):
        assert n_tokens == len(text.split())
        assert total == pytest.approx(reference_score(model, text), abs=1e-3)
        assert perplexity == pytest.approx(np.exp(-total / n_tokens))
        assert bits == pytest.approx(
            -total / np.log(2) / (len(text.strip().encode()) + 1)
        )


def test_the_start_of_an_unknown_word_depends_on_both_neighbours(spark):
    # Every long word occurs once, and only its first three bytes go with its neighbour.
    shapes = ["red abc{}", "blue uvw{}", "def{} hot", "rst{} cold"]
    endings = [first + second for first in ascii_letters for second in ascii_letters]
    corpus = list(
        enumerate(shape.format(ending) for ending in endings for shape in shapes)
    )
    trained = train_masked_model(
        documents(spark, corpus), mask_rate=1.0, epochs=4, shares=1
    )
    swapped = ["red uvw{}", "blue abc{}", "rst{} hot", "def{} cold"]
    fitting, unfitting = (
        trained.score(pa.array([shape.format("aa") for shape in texts]))
        .field("sum")
        .to_numpy()
        for texts in (shapes, swapped)
    )
    assert (fitting > unfitting + 1).all()


def test_the_lexicon_grows_with_the_corpus(spark):
    for size in 500, 6000:
        words = [f"word{n}" for n in range(size)]
        corpus = [(n, " ".join([*words, f"once{n}"])) for n in range(12)]
        trained = train_masked_model(documents(spark, corpus), shares=1)
        assert sorted(trained.lexicon.frequent.to_pylist()) == sorted(words)


def test_every_position_is_a_training_target_by_default(spark, monkeypatch):
    totals = []

    def recorded(*arguments: object) -> np.ndarray:
        totals.append(sum_over_tasks(*arguments))
        return totals[-1]

    monkeypatch.setattr(module, "sum_over_tasks", recorded)
    train_masked_model(
        documents(spark, [(n, generate_sentences(n)) for n in range(50)])
    )
    assert sum(total[-1] for total in totals[1:]) == 50 * 80


def test_odd_rows_and_clashing_columns(spark, model):
    found = [(1, None), (2, ""), (None, " \n"), (3, "ask1"), (3, "ask1")]
    found += [(4, generate_sentences(1, 400_000))]
    docs = with_extra_columns(documents(spark, found), "scores", "n_tokens", "row")
    scored = score_documents(docs, model).filter("scores = 'scores'")
    results = rows(
        scored.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")
    )
    assert results[:3] == [(None, 0, 0.0, None), (1, 0, 0.0, None), (2, 0, 0.0, None)]
    assert (
        results[3] == pytest.approx(results[4], rel=1e-5) and results[5][1] == 800_000
    )
    assert score_documents(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("corpus", [[], [(1, None), (2, " ")]])
def test_a_corpus_without_words_gives_a_uniform_model(spark, corpus):
    untrained = train_masked_model(documents(spark, corpus), shares=1)
    scored = records(score_documents(documents(spark, [(1, "a")]), untrained))
    assert scored[0]["pseudo_perplexity"] == pytest.approx(4096, rel=1e-4)


def test_held_out_documents_beat_their_corrupted_versions(spark, supplied):
    docs = read_table(spark, supplied, "documents")
    trained = train_masked_model(docs.filter("xxhash64(text) % 2 = 0"))
    held_out = records(docs.filter("xxhash64(text) % 2 != 0 AND n_chars > 1000"))
    texts = [doc["text"] for doc in held_out]
    draw = random.Random(0)
    # Both corruptions are made up for the test.
    shuffled = [
        " ".join(draw.sample(words, len(words))) for words in map(str.split, texts)
    ]
    mirrored = [text[::-1] for text in texts]
    intact, *corrupted = (
        trained.score(pa.array(version)).field("sum").to_numpy()
        for version in (texts, shuffled, mirrored)
    )
    assert all((intact > scores).mean() > 0.9 for scores in corrupted)


def test_every_supplied_word_is_scored(spark, supplied):
    scored = document_likelihoods(spark, supplied).filter("log_likelihood < 0")
    docs = read_table_rows(supplied, "documents")
    expected = sorted(
        (doc["doc_id"], len(doc["text"].encode().split())) for doc in docs
    )
    assert rows(scored.select("doc_id", "n_tokens")) == expected
