"""Corpus operators against brute force on small rows; all texts here are made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnscope.llm import (
    fingerprints, lengths, mixing, near_copies, neighbours, packing, personal_data, quality, repeated_lines, repeated_passages,
)
from churnscope.llm.tokens import default_tokenizer

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


PASSAGE = prose(1, 70)
TEXTS = [
    None, "", " ", "\n\n", "one", "One TWO", PASSAGE, PASSAGE, PASSAGE.upper(), PASSAGE + " end", f"{prose(2, 30)}\n{PASSAGE}\n{prose(3, 9)}",
    f"new\n{PASSAGE}\n\n{prose(4, 5)}", prose(5, 400), "é 漢字 😀 " * 60, "ab" * 300, "x" * 5000, prose(6, 6000), "<|endoftext|> don't ½ ª ΟΔΟΣ", "a\tb\x0bc\r\nd",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", None if k % 5 == 0 else f"s{k % 3}", "clash") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string").repartition(3)


def rows_by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_packing_round_trip(docs):
    tokenizer, pieces = Tokenizer.from_file(default_tokenizer()), defaultdict(list)
    for row in packing.pack(docs).collect():
        assert row["length"] & (row["length"] - 1) == 0 and row["length"] <= 4096 and row["offset"] == 0
        pieces[row["doc_id"]].append(row)
    for k, text in enumerate(TEXTS):
        ids = b"".join(bytes(row["ids"]) for row in sorted(pieces[k], key=lambda row: row["start"]))
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert {row["doc_tokens"] for row in pieces[k]} == {len(expected)}
    assert packing.binary_lengths(4096 * 2 + 5) == [4096, 4096, 4, 1]


def test_length_histogram(docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    sizes = np.array([len(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in TEXTS])
    sums = lengths.with_suffix_sums(lengths.length_histogram(docs))
    for row in sums.collect():
        assert row["documents"] == (sizes == row["n_tokens"]).sum()
        assert row["documents_from"] == (sizes >= row["n_tokens"]).sum()
        assert row["truncated_tokens"] == np.minimum(sizes, row["n_tokens"]).sum()
    assert lengths.length_at(sums, 1.0).first()[0] == sizes.max()


def test_fingerprints(docs):
    table = docs.withColumn("print", fingerprints.fingerprint("text"))
    prints = {row["doc_id"]: row["print"] for row in table.collect()}
    assert prints[6] == prints[7] and prints[0] == prints[1] == ""
    pair = docs.sparkSession.createDataFrame([(prints[12], prints[12]), (prints[12], prints[16]), ("", ""), (prints[12], "")], "a string, b string")
    same, other, empty, none = [row[0] for row in pair.select(fingerprints.containment("a", "b")).collect()]
    assert same == empty == 1 and other < 0.2 and none == 0


def test_edited_copies(docs):
    found = rows_by_id(fingerprints.edit_and_compare(docs))
    for k, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[k - 1] or ""
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert found[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and found[k]["n_chars"] == len(text)
        assert found[k]["fingerprint"] == found[(k - 1) % len(TEXTS)]["fingerprint"] or text != after
    assert len(found) == len(TEXTS) and found[7]["near_next"] == 1 and found[16]["near_edited"] > 0.6


def test_repeated_passages(docs):
    seen, found = set(), rows_by_id(repeated_passages.drop_repeated_passages(docs))
    for k, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                gone[start : start + 100] = True
            seen.add(data[start : start + 100])
        assert bytes(found[k]["kept"]) == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert found[k]["n_removed"] == gone.sum() and found[k]["n_bytes"] == len(data)


def test_repeated_lines(docs):
    found = rows_by_id(repeated_lines.drop_repeated_lines(docs))
    assert found[6]["text"] == PASSAGE and found[7]["text"] == ""
    assert found[10]["text"] == f"{prose(2, 30)}\n{prose(3, 9)}"
    assert found[11]["text"] == f"new\n\n{prose(4, 5)}" and found[11]["n_removed"] == 1
    untouched = [k for k in range(len(TEXTS)) if k not in (7, 10, 11)]
    assert all(found[k]["text"] == TEXTS[k] for k in untouched)


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_copies(docs, words, percent):
    sets = []
    for text in TEXTS:
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(own[k : k + words]) for k in range(max(1, len(own) - words + 1))} if own else set())
    component = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= percent * len(one | other):
                    component[a] = component[b] = min(component[a], component[b])
    found = rows_by_id(near_copies.group_near_copies(docs, words, percent))
    assert [found[k]["component_id"] for k in range(len(sets))] == component
    assert [found[k]["n_shingles"] for k in range(len(sets))] == list(map(len, sets))
    assert near_copies.keep_one_of_each(docs, words, percent).count() == len(set(component))


def test_near_copies_of_repeated_rows(spark):
    rows = [(3, PASSAGE), (3, PASSAGE), (5, PASSAGE + " end"), (None, PASSAGE), (None, prose(8, 50)), (None, prose(8, 50)), (3, prose(9, 50)), (7, ""), (7, ""), (8, "")]
    found = near_copies.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [rows[0], rows[4], rows[6], rows[7], rows[9]]))


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 16))
    vectors = [*base.tolist(), *(base[:40] + rng.normal(size=(40, 16)) * 0.05).tolist(), base[0].tolist(), None, [0.0] * 16, [float("nan")] * 16, [1.0], []]
    found = {r["vec_id"]: r for r in neighbours.link_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors[:341]) / np.linalg.norm(vectors[:341], axis=1)[:, None]
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    links = np.array([found[k]["n_links"] for k in range(len(vectors))])
    assert (links[:341] <= expected).all() and links[:341].sum() >= 0.9 * expected.sum() and not links[341:].any()
    assert found[340]["component_id"] == 0 and not found[340]["kept"] and found[345]["kept"]


def test_mixing(spark, docs):
    rows = [(k, f"s{k % 4}" if k % 4 else None, prose(k, 1 + k % 60)) for k in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sizes = mixing.document_sizes(table)
    targets = mixing.source_targets(sizes)
    taken = mixing.copies(sizes, targets).groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")
    ).collect()
    assert all(abs(row["taken"] - row["target"]) <= 60 and row["most"] <= 3 for row in taken)
    assert sum(row["target"] for row in taken) == pytest.approx(sizes.agg(F.sum("size")).first()[0])
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_mixing_is_fair():
    """Each document is taken as often as its share says, whatever the sizes beside it."""
    sizes = [900, 300, 299, 40, 40, 7, 1, 1, 0]
    group = pa.table({"doc_id": list(range(len(sizes))), "size": sizes, "share": [0.2] * 8 + [0.0]})
    taken = []
    for seed in range(4000):
        rows = mixing._settle(str(seed), True)(group).sort_by("doc_id")
        taken.append(rows["share"].to_pylist())
    assert set(np.ravel(taken)) == {0.0, 1.0}
    assert np.abs(np.mean(taken, axis=0)[:8] - 0.2).max() < 0.03


def test_targets_stop_at_three_times_the_source(spark):
    rows = [(1, "a", "one two"), (2, "b", prose(1, 50)), (3, None, prose(2, 48))]
    targets = mixing.source_targets(mixing.document_sizes(spark.createDataFrame(rows, "doc_id long, source string, text string")))
    assert {row["source"]: round(row["target"], 6) for row in targets.collect()} == {"a": 6, "b": round(94 * 2 / 3, 6), None: round(94 / 3, 6)}


def test_index_finds_similar_sets():
    """Against all pairs: sets of many sizes, chains of near-copies and one very common part."""
    rng = np.random.default_rng(4)
    common = rng.integers(0, 2**63, 60, np.uint64)
    sets = [np.unique(np.append(rng.integers(0, 2**63, rng.integers(1, 300), np.uint64), common)) for _ in range(60)]
    for k in range(120):
        base = sets[rng.integers(0, len(sets))]
        sets.append(np.unique(np.append(rng.permutation(base)[rng.integers(0, 12) :], rng.integers(0, 2**63, rng.integers(0, 9), np.uint64))))
    root = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            both = len(np.intersect1d(one, sets[b]))
            if 100 * both >= 85 * (len(one) + len(sets[b]) - both) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert near_copies.linked(sets, 85).tolist() == root and len(set(root)) < len(root)


def test_quality(spark):
    rows = [(k, prose(k, 40) if k % 3 else " ".join(f"{word}###" for word in prose(k, 40).split()), int(k % 3 > 0)) for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality.train(table, table.where("doc_id < 400"))
    held_out = quality.score(table.where("doc_id >= 400"), weights).collect()
    assert np.mean([(row["score"] >= 0.7) == row["label"] for row in held_out]) > 0.95
    assert quality.keep_good(table, weights).columns == table.columns


def test_quality_without_labels(docs):
    weights = quality.train(docs, docs.selectExpr("doc_id", "cast(null as int) as label"))
    assert not weights.any() and {row["score"] for row in quality.score(docs, weights).collect()} == {0.5}
    assert quality.score(docs.limit(0), quality.train(docs.limit(0), docs.selectExpr("doc_id", "1 as label"))).count() == 0


def test_personal_data(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [
        None, "", "a@b.com_x@c.org a.b@c@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004", "4111 1111 1111 1111 or 4111-1111-1111-1112 +1 (017) 555-7713 +4",
        "😀 é a@b.co 4111111111111111", "1" * 3000, *(f'word the access key {key[k:]}{key[:k]} ok' for k in range(20)), "see the access key QX-99-ZZ-17 now",
    ]
    found = rows_by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    said = lambda k, spans="by_form": [texts[k][span["start"] : span["end"]] for span in found[k][spans]]
    assert said(2) == ["a@b.com", "_x@c.org", "c@d.e"]
    assert said(3) == ["1.2.3.4", "5.6.7.8", "001.002.003.004"]
    assert said(4) == ["4111 1111 1111 1111", "+1 (017) 555-7713"]
    assert said(5) == ["a@b.co", "4111111111111111"] and found[0]["spans"] == found[6]["spans"] == []
    assert said(27, "spans") == ["QX-99-ZZ-17"]


def test_identifiers_in_any_context(spark):
    keys = [hashlib.sha256(b"made up %d" % k).hexdigest() for k in range(25)]
    texts = [
        f"{keys[0]} first", f"a rare place {keys[1]}", *(f"the mixed pattern {key}" for key in keys[2:5]), "the mixed pattern QX-11-ZZ-18",
        *(f"the access key {key}" for key in keys[5:]), "the access key QX-99-ZZ-17", "elsewhere stands QX-99-ZZ-17 too",
        "call +1 (017) 555-7713", "score of 555-7713",
    ]
    found = rows_by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    said = [[text[span["start"] : span["end"]] for span in found[k]["spans"]] for k, text in enumerate(texts)]
    assert said == [*([key] for key in keys[:5]), [], *([key] for key in keys[5:]), ["QX-99-ZZ-17"], ["QX-99-ZZ-17"], ["+1 (017) 555-7713"], []]


@pytest.mark.parametrize("kind", ["email", "card"])
def test_forms_seed_patterns(spark, kind):
    """Addresses without a digit and cards in groups of digits; all are made up."""
    worth = lambda digits: sum(sum(divmod(int(digit) * (1 + (k % 2 == 0)), 10)) for k, digit in enumerate(digits))
    cards = [f"4000 0000 00{k} 000{-worth(f'4000000000{k}000') % 10}" for k in range(10, 30)]
    values = cards if kind == "card" else [f"{word}@site.org" for word in WORDS]
    texts = ["we write to QX-99-ZZ-17", *(f"we write to {value}" for value in values)]
    found = rows_by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [texts[0][span["start"] : span["end"]] for span in found[0]["spans"]] == ["QX-99-ZZ-17"]


@pytest.mark.parametrize("operator", [
    packing.pack, lengths.length_histogram, repeated_passages.drop_repeated_passages, repeated_lines.drop_repeated_lines,
    near_copies.group_near_copies, personal_data.find_personal_data, fingerprints.edit_and_compare,
])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_token_checksum(spark, docs):
    piece = packing.pack(docs).select("ids", F.crc32("ids").alias("crc")).first()
    assert piece["crc"] == zlib.crc32(bytes(piece["ids"])) and os.path.exists(default_tokenizer())


def test_passages_hash_texts_once(spark, monkeypatch):
    from churnscope.llm import repeated_passages as passages

    plans, keep = [], passages.stored
    monkeypatch.setattr(passages, "stored", lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or keep(rows))
    text = " ".join(f"made up word {k}" for k in range(30))
    docs = spark.createDataFrame([(1, text), (2, "x" + text)], "doc_id long, text string")
    assert {row["doc_id"] for row in passages.repeated_ranges(docs).collect()} == {2}
    assert plans[0].count("MapInArrow") == 1
