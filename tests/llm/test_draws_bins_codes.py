"""Importance draws, best-fit packing and vector codes against brute force; all rows are made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnscope.llm import best_fit, importance, ranking, vector_codes
from churnscope.llm.tokens import default_tokenizer

WORDS = "alpha beta gamma delta Epsilon zeta eta theta iota é漢 x1 don't".split()


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


TEXTS = [None, "", " ", "one", "\x00 a\x7fb", "É and é", prose(0, 9000), *(prose(k, k % 60) for k in range(300)), *[prose(5, 40)] * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, -1) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, rank int").repartition(5)


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(run.encode()) % 10_000 for run in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_importance_draw(spark, docs, monkeypatch):
    monkeypatch.setattr(importance, "STRETCH", 7)
    target = spark.createDataFrame([(prose(1000, 80),), ("zeta zeta eta",), (None,)], "text string")
    corpus, wanted = (Counter(b for text in texts for b in features(text)[1]) for texts in (TEXTS, [row[0] for row in target.collect()]))
    size, aim = sum(corpus.values()), sum(wanted.values())
    expected = []
    for k, text in enumerate(TEXTS):
        words, own = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (size + 10_000) / ((corpus[b] + 1) * (aim + 10_000)))) for b in own]
        weight = sum(gains) // len(own) if own else 0
        draw = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        expected.append([k, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296))), len(words)])
    eligible = sorted((row for row in expected if row[4] >= 20), key=lambda row: (-row[3], row[0]))
    ranks = {row[0]: k + 1 for k, row in enumerate(eligible[: 25 * len(eligible) // 100])}
    found = sorted(map(tuple, importance.draw_documents(docs, target).collect()))
    assert found == [(*row[:4], ranks.get(row[0])) for row in expected]
    kept = importance.resample(docs, target)
    assert kept.columns == docs.columns and {row["doc_id"] for row in kept.collect()} == set(ranks)


def test_ranks_with_ties_and_nulls(spark):
    rows = [(k % 3 or None, k % 5 or None) for k in range(500)] + [(2, 1)] * 700
    found = ranking.with_ranks(spark.createDataFrame(rows, "score long, key long").repartition(6), "score", "key").collect()
    ranked = [row[:2] for row in sorted(found, key=lambda row: row["rank"])]
    assert sorted(row["rank"] for row in found) == list(range(1, len(rows) + 1))
    assert ranked == sorted(rows, key=lambda row: (-(row[0] or 0), row[1] or 0))


def test_best_fit():
    bins, places, held = best_fit.best_fit(np.array([5, 3, 3, 7, 1, 10]), 10)
    assert bins.tolist() == [2, 1, 2, 1, 2, 0] and places.tolist() == [0, 7, 5, 0, 8, 0] and held.tolist() == [10, 10, 9]


@pytest.mark.parametrize("run_tokens, fan_in", [(4_000_000, 32), (300, 2)])
def test_close_packing_round_trip(docs, monkeypatch, run_tokens, fan_in):
    monkeypatch.setattr(best_fit, "RUN_TOKENS", run_tokens)
    monkeypatch.setattr(best_fit, "FAN_IN", fan_in)
    tokenizer, pieces, sequences = Tokenizer.from_file(default_tokenizer()), defaultdict(list), defaultdict(list)
    for row in best_fit.pack(docs, room=256).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    tokens = 0
    for k, text in enumerate(TEXTS):
        own = sorted(pieces[k], key=lambda row: row["piece"])
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(bytes(row["ids"]) for row in own), "<u4").tolist() == expected
        assert [(row["piece"], row["start"]) for row in own] == [(k, 256 * k) for k in range(len(own))]
        assert all(row["length"] == 256 for row in own[:-1])
        tokens += len(expected)
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == [sum(length for _, length in own[:k]) for k in range(len(own))]
        assert sum(length for _, length in own) <= 256
    assert len(sequences) <= 1.05 * tokens / 256 + 1


def brute_codes(vectors: list, entries: int):
    """k-means in whole numbers that measures every distance."""
    points = np.floor(1024 * np.array(vectors)).astype(np.int64)
    codes, books, errors = [], [], 0
    for own in np.split(points, 4, axis=1):
        book = own[:entries].copy()
        for turn in range(5):
            squares = ((own[:, None] - book) ** 2).sum(2)
            near = squares.argmin(1)
            if turn < 4:
                for k in np.unique(near):
                    book[k] = own[near == k].sum(0) // (near == k).sum()
        codes.append([f"{k:02x}" for k in near])
        errors = errors + squares.min(1)
        books.append(book)
    return ["".join(parts) for parts in zip(*codes)], errors.tolist(), np.array(books)


@pytest.mark.parametrize("entries", [256, 24])
def test_vector_codes(spark, entries):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 8))
    vectors = np.round(centres[rng.integers(0, 30, 700)] + rng.normal(size=(700, 8)) * rng.choice([0, 0.05, 1], 700)[:, None], 2).tolist()
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    rows = [(k, vector, k % 3 or None, "clash") for k, vector in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(4)
    codes, books = vector_codes.compress(table, entries=entries)
    expected_codes, errors, expected_books = brute_codes(vectors, entries)
    found = sorted(vector_codes.with_label_error(codes).collect())
    assert [row["vec_id"] for row in found] == list(range(700))
    assert (books.astype(np.int64) == expected_books).all()
    assert [row["code"] for row in found] == expected_codes and [row["error"] for row in found] == errors
    for label in (None, 1, 2):
        assert {row["label_error"] for row in found if row["label"] == label} == {sum(e for k, e in enumerate(errors) if (k % 3 or None) == label)}


def test_hot_labels(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "HOT_LABEL", 3)
    rows = [(k, k % 2 if k < 12 else None if k < 14 else k, 1) for k in range(16)]
    found = sorted(vector_codes.with_label_error(spark.createDataFrame(rows, "vec_id long, label int, error long")).collect())
    assert [row["label_error"] for row in found] == [6] * 12 + [2, 2, 1, 1]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert importance.draw_documents(none, none).count() == importance.resample(none, docs).count() == 0
    assert importance.draw_documents(docs, none).count() == docs.count()
    assert best_fit.pack(none).count() == 0
    assert vector_codes.compress(spark.createDataFrame([], "vec_id long, embedding array<double>, label int"))[0].count() == 0
