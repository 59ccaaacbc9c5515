import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotemill.llm import classifier, queries
from quotemill.llm.classifier import Ftrl, QualityModel
from quotemill.schemas import INT, LONG, schema
from tests.compare import collect_rows
from tests.feeds import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    spark_hash,
    with_conflicting_columns,
    words,
)

LABELS = schema(doc_id=LONG, quality=INT)


def make_spam(seed: int, count: int = 60) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return " ".join(f"{word.upper()}!!" for word in words(seed, count))


EXAMPLES = [(n, make_prose(n, 60) if n % 2 else make_spam(n)) for n in range(60)]


@pytest.fixture(scope="module")
def labels(spark):
    return make_df(spark, LABELS, [(n, n % 2) for n in range(60)])


@pytest.fixture(scope="module")
def model(spark, labels) -> QualityModel:
    return classifier.train(
        make_documents_df(spark, EXAMPLES), labels, examples_per_learner=30
    )


def test_ftrl_updates_match_published_formulas():
    ftrl = Ftrl(alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    state = np.zeros((2, 3))
    ftrl.update(state, np.array([1]), np.array([2.0]), 1)
    weight = 0.9 / (2 / 0.5 + 0.2)
    assert ftrl.weights(*state).tolist() == pytest.approx([0, weight, 0])
    ftrl.update(state, np.array([1]), np.array([1.0]), 0)
    gradient = 1 / (1 + math.exp(-weight))
    sigma = (math.sqrt(1 + gradient**2) - 1) / 0.5
    assert state[:, 1].tolist() == pytest.approx(
        [-1 + gradient - sigma * weight, 1 + gradient**2]
    )


def test_classifies_held_out_sample_documents_accurately(corpus, sample_texts):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_scores(corpus.spark, corpus.folder).collect()
    }
    assert {n: row.held_out for n, row in rows_by_id.items()} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in sample_texts
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )
    for label in (0, 1):
        labelled_ids = collect_rows(
            corpus.labels().filter(F.col("quality") == label).select("doc_id")
        )
        is_correct = [
            rows_by_id[n].predicted == label
            for (n,) in labelled_ids
            if rows_by_id[n].held_out
        ]
        assert len(is_correct) >= 10 and np.mean(is_correct) >= 0.9


def test_partitioning_and_invalid_labels_do_not_affect_model(spark, labels, model):
    documents_df = with_conflicting_columns(
        make_documents_df(
            spark, [*reversed(EXAMPLES), (70, "a"), (71, "b"), (None, "c")]
        )
    )
    edge_case_labels_df = make_df(
        spark, LABELS, [(1, 1), (70, 0), (70, 1), (71, None), (71, 5), (None, 1)]
    )
    retrained_model = classifier.train(
        documents_df.repartition(3),
        labels.union(edge_case_labels_df),
        examples_per_learner=30,
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_max_examples_limits_training_set(spark, labels, model):
    limited_model = classifier.train(
        make_documents_df(spark, EXAMPLES), labels, epochs=1, max_examples=1
    )
    assert (
        0
        < np.count_nonzero(limited_model.weights)
        < 4 * 60
        < np.count_nonzero(model.weights)
    )


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    prose_then_spam = f"{make_prose(1, 3000)} {make_spam(1, 100_000)}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_prose(99, 80)),
        (20, make_spam(98)),
        (20, make_spam(98)),
        (21, prose_then_spam),
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    scores = collect_rows(model.score(documents_df).select("doc_id", "score"))
    by_id = dict(scores)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert (
        by_id[0] == by_id[1] == by_id[2]
        and by_id[None] > 0.9
        and max(by_id[20], by_id[21]) < 0.1
    )
    filtered_df = model.keep(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n, score in scores if score >= 0.3
    }


def test_model_trained_on_empty_input_scores_one_half(spark, labels):
    empty_model = classifier.train(
        make_documents_df(spark, []), labels.limit(0), epochs=1
    )
    assert collect_rows(
        empty_model.score(make_documents_df(spark, EXAMPLES[:1])).select("score")
    ) == [(0.5,)]
    assert empty_model.score(make_documents_df(spark, [])).isEmpty()


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    assert loaded.features == model.features and np.array_equal(
        loaded.weights, model.weights
    )


def reference_features(text: str | None, bits: int = 18) -> dict[int, float]:
    golden_gamma = 0x9E3779B97F4A7C15

    def mix64(value: int) -> int:
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value %= 2**64
            value = (value ^ value >> shift) * factor
        return value

    def hash_word(word: bytes) -> int:
        chunks = (
            (int.from_bytes(word[i : i + 8], "little"), len(word) - i)
            for i in range(0, len(word), 8)
        )
        return sum(
            mix64(chunk + remaining * golden_gamma) for chunk, remaining in chunks
        )

    def classify_byte(byte: bytes) -> int:
        is_lower_or_non_ascii = byte.islower() or not byte.isascii()
        return ord(
            "a"
            if is_lower_or_non_ascii
            else "A" if byte.isupper() else "0" if byte.isdigit() else byte
        )

    tokens = (text or "").encode().split()
    counts = Counter()
    repeat_flags = [word == previous for word, previous in zip(tokens, [None, *tokens])]
    shape_hashes = [
        mix64(
            256 * classify_byte(word[:1])
            + classify_byte(word[-1:])
            + (100 + is_repeat) * golden_gamma
        )
        for word, is_repeat in zip(tokens, repeat_flags)
    ]
    for unigrams in ([*map(hash_word, tokens)], shape_hashes):
        bigrams = [
            mix64(left * golden_gamma + right)
            for left, right in zip(unigrams, [*unigrams[1:], 0])
        ]
        counts.update(max(value % 2**bits, 1) for value in unigrams + bigrams)
    return {0: 1.0} | {
        index: math.sqrt(count / len(tokens)) for index, count in counts.items()
    }


@pytest.mark.parametrize("piece_bytes", [1, 40, 1 << 20])
def test_features_match_reference_for_any_slice_size(monkeypatch, piece_bytes):
    monkeypatch.setattr("quotemill.llm.words.SLICE_BYTES", piece_bytes)
    texts = [
        *EDGE_CASE_TEXTS,
        make_spam(1),
        make_prose(1, 100),
        "far" + " " * 200 + "apart" + " " * 200,
    ]
    indices, values, offsets = classifier.NgramFeatures().of(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert dict(zip(indices[start:end], values[start:end])) == pytest.approx(
            reference_features(text)
        )


def test_scores_match_reference_training(spark, labels):
    ftrl = Ftrl()
    z = defaultdict(float)
    squared_grad_sums = defaultdict(float)

    def compute_weight(index: int) -> float:
        thresholded = math.copysign(max(abs(z[index]) - ftrl.l1, 0), -z[index])
        return thresholded / (
            (ftrl.beta + math.sqrt(squared_grad_sums[index])) / ftrl.alpha + ftrl.l2
        )

    def score(text: str | None) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    compute_weight(index) * value
                    for index, value in reference_features(text).items()
                )
            )
        )

    for doc_id, text in sorted(EXAMPLES, key=lambda example: spark_hash(*example)) * 2:
        error = score(text) - doc_id % 2
        for index, value in reference_features(text).items():
            updated_sum = squared_grad_sums[index] + (error * value) ** 2
            z[index] += error * value - (
                math.sqrt(updated_sum) - math.sqrt(squared_grad_sums[index])
            ) / ftrl.alpha * compute_weight(index)
            squared_grad_sums[index] = updated_sum
    model = classifier.train(make_documents_df(spark, EXAMPLES), labels, epochs=2)
    unseen_texts = [*EDGE_CASE_TEXTS, make_spam(99), make_prose(99, 9)]
    assert model.probabilities(pa.array(unseen_texts)).to_pylist() == pytest.approx(
        [*map(score, unseen_texts)]
    )
