import random

import numpy as np
import pyarrow as pa
import pytest

from oncostage.llm.recurrent import ForwardPass, init_weights
from oncostage.llm.toxicity import (
    load_toxicity_model,
    save_toxicity_model,
    score_toxicity,
    train_toxicity,
    select_training_sample,
)
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text, table

# Synthetic insults with a common stem.
INSULTS = ["grexzal", "grexzor", "grexzim", "grexzup", "grexzet", "grexzyn"]


def inject_insults(text, seed, insults=INSULTS):
    rng, words = random.Random(seed), text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def labelled(doc_ids):
    texts = {doc_id: generate_text(doc_id, 20 + doc_id % 200) for doc_id in doc_ids}
    return [
        (doc_id, inject_insults(text, doc_id) if doc_id % 5 == 0 else text)
        for doc_id, text in texts.items()
    ]


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)),
        (None, 1),
        (104, None),
        (9_999, 1),
    ]
    return train_toxicity(
        make_documents_df(spark, [*labelled(range(400)), *EDGE_CASE_ROWS[:3]]),
        labels(spark, label_rows),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: values.astype(float) for name, values in init_weights(3, 4, rng).items()
    }
    features = rng.normal(size=(6, 3, 2))
    mask = np.arange(6)[:, None] < [6, 4]
    d_logits = np.array([0.7, -1.2])
    d_weights, d_features = ForwardPass(
        weights, features, mask, training=True
    ).gradients(d_logits)
    for values, gradient in [
        (features, d_features),
        *((weights[name], d_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = ForwardPass(weights, features, mask).logits @ d_logits
            values[index] += 1e-6
            after = ForwardPass(weights, features, mask).logits @ d_logits
            values[index] -= 1e-6
            assert (after - before) / 1e-6 == pytest.approx(gradient[index], abs=1e-5)


def test_held_out_accuracy(spark, model):
    scores = score_toxicity(
        make_documents_df(spark, labelled(range(1_000, 1_300))), model
    ).collect()
    assert sum((row.score >= 0.7) == (row.doc_id % 5 == 0) for row in scores) >= 297


def test_character_features_detect_unseen_variants_anywhere_in_long_text(model):
    clean = generate_text("long", 20_000)
    toxic = inject_insults(generate_text(1, 20), 1, ["GREXZOO!", "grexzish"])
    texts = [
        clean,
        f"{toxic} {clean}",
        f"{clean[:70_000]} {toxic} {clean[70_000:]}",
        f"{clean} {toxic}",
    ]
    scores, _ = model.score(pa.array(texts))
    assert (scores >= 0.7).tolist() == [False, True, True, True]
    assert scores == pytest.approx(
        [model.score(pa.array([text]))[0][0] for text in texts], abs=1e-5
    )


def test_saved_model_gives_the_same_scores(spark, model, tmp_path):
    save_toxicity_model(spark, model, str(tmp_path / "model"))
    texts = pa.array([text for _, text in labelled(range(20))])
    assert np.array_equal(
        load_toxicity_model(spark, str(tmp_path / "model")).score(texts),
        model.score(texts),
    )


def test_handles_edge_case_rows(spark, model):
    scores = score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS), model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.7 for row in scores
    )
    assert {
        (row.score, row.n_windows) for row in scores if row.doc_id in (101, 102, 103)
    } == {(0, 0)}
    assert (
        score_toxicity(make_documents_df(spark, [(1, None)]), model).first().score == 0
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, marks):
    docs_df = make_documents_df(spark, labelled(range(5)))
    assert {
        row.score
        for row in score_toxicity(
            docs_df, train_toxicity(docs_df, labels(spark, marks))
        ).collect()
    } == {0}


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [
        *labelled(range(100)),
        *((doc_id, "the same text") for doc_id in range(101, 400, 5)),
    ]
    docs_df = make_documents_df(spark, rows)
    labels_df = labels(spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows])
    assert len(select_training_sample(docs_df, labels_df, 1_000, 10**6)) == 101
    assert (
        sorted(
            select_training_sample(docs_df, labels_df, 10, 10**6)["toxic"].to_pylist()
        )
        == [False] * 5 + [True] * 5
    )
    assert (
        0
        < len(
            "".join(
                select_training_sample(docs_df, labels_df, 1_000, 9_000)[
                    "text"
                ].to_pylist()
            ).encode()
        )
        <= 9_000
    )
