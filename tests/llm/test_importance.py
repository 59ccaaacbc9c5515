"""Test importance resampling and k-th key selection against pure-Python reference implementations."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import ordering, queries, words
from quotemill.llm.importance import HashedFeatures, filter_sampled, resample
from quotemill.schemas import LONG, schema
from tests.compare import assert_same_rows, collect_rows
from tests.feeds import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_features(text: str | None, max_n: int = 2) -> list[int]:
    tokens = reference_words(text)
    ngrams = (
        tokens[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(tokens) - n + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]


def reference_resample(
    documents: list[tuple], targets: list[str], percent: int = 25
) -> list[tuple]:
    features = [reference_features(text) for _, text in documents]
    raw_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in reference_features(text)
    )
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    rows, candidates = [], []
    for (doc_id, text), buckets in zip(documents, features, strict=True):
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        uniform = (
            int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        rows.append([doc_id, len(buckets), weight, score, None])
        if score is not None and len(reference_words(text)) >= 20:
            candidates.append(rows[-1])
    candidates.sort(key=lambda row: (-row[3], row[0], row[1]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[4] = rank
    return rows


def test_corpus_resampling_matches_full_sort_reference(corpus, sample_texts):
    result_df = queries.importance_sample(corpus.spark, corpus.folder)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    targets = [row.text for row in corpus.benchmark().collect()]
    assert_same_rows(result_df, reference_resample(list(sample_texts.items()), targets))


@pytest.mark.parametrize("percent", [0, 50, 100])
def test_handles_edge_cases_ties_and_many_duplicates(spark, percent):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((10 + n, make_prose(n, 15 + n)) for n in range(12)),
        (None, make_prose(1, 40)),
    ]
    rows += [(99, make_prose("copy", 30))] * 20
    targets = [make_prose(3, 50), None, ""]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = resample(
        documents_df, make_documents_df(spark, enumerate(targets)), percent
    )
    expected = reference_resample(rows, targets, percent)
    assert_same_rows(result_df, expected)
    sampled_df = filter_sampled(documents_df, result_df)
    assert sampled_df.columns == documents_df.columns
    assert {row[0] for row in collect_rows(sampled_df)} == {
        row[0] for row in expected if row[4]
    }


def test_handles_empty_documents_or_targets(spark):
    empty_df = make_documents_df(spark, [])
    rows = [(n, make_prose(n, 30)) for n in range(4)]
    assert resample(empty_df, make_documents_df(spark, rows)).isEmpty()
    assert_same_rows(
        resample(make_documents_df(spark, rows), empty_df), reference_resample(rows, [])
    )


@pytest.mark.parametrize("piece_bytes", [1, 50, 1 << 20])
def test_slicing_preserves_features_of_long_texts_and_words(monkeypatch, piece_bytes):
    monkeypatch.setattr(words, "SLICE_BYTES", piece_bytes)
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(1, 200),
        " ".join("y" * size for size in range(28, 38)),
        "far" + "." * 200 + "apart",
    ]
    batches = list(HashedFeatures(longest=3).of(pa.array(texts)))
    actual = np.hstack([np.vstack(batch[1:]) for batch in batches]).T.tolist()
    assert sorted(actual) == sorted(
        [n, bucket]
        for n, text in enumerate(texts)
        for bucket in reference_features(text, 3)
    )


@pytest.mark.parametrize("place", [1, 250, 600])
def test_select_kth_key_prunes_at_least_a_quarter_per_pass_on_skewed_keys(spark, place):
    rng = random.Random(place)
    keys = sorted(
        [(rng.randrange(-40, 40), rng.randrange(2**62)) for _ in range(500)]
        + [(-9, 7)] * 100
    )
    skewed_dfs = [
        make_df(spark, schema(a=LONG, b=LONG), chunk).coalesce(1)
        for chunk in (keys[:5], keys[5:500], keys[500:])
    ]
    partitioned_df = (
        skewed_dfs[0]
        .union(skewed_dfs[1])
        .union(skewed_dfs[2])
        .repartitionByRange(3, "a")
    )
    with mock.patch.object(
        ordering, "weighted_median", wraps=ordering.weighted_median
    ) as median_spy:
        assert ordering.select_kth_key(partitioned_df, place) == keys[place - 1]
    sizes = [
        sum(partition.size for partition in call.args[0])
        for call in median_spy.call_args_list
    ]
    assert sizes[0] == 600 and len(median_spy.call_args_list[0].args[0]) == 3
    assert all(after <= 0.75 * before for before, after in pairwise(sizes))
    with pytest.raises(IndexError):
        ordering.select_kth_key(partitioned_df, 601)
