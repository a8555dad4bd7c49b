"""Exact, near and line de-duplication against brute force on small made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from keelson.llm import exact_dedup, line_dedup, near_dedup, shingles

DOCS = "doc_id long, text string, row string, n_lines string"


def _docs(spark, texts):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "n") for i, t in texts], DOCS)


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeé") for _ in range(4)) for _ in range(n)]


def test_exact_duplicates_follow_normalised_text(spark):
    long = "x y " * 5000
    texts = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (4, None), (8, ""), (2, long), (7, long), (6, long + "z"),
             (1, "A b"), (None, "a b"), (10, "x" * 4096 + "y" * 4096), (11, "y" * 4096 + "x" * 4096)]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(_docs(spark, texts)).collect()}
    assert {i: r.keep_id for i, r in got.items()} == {
        5: 3, 3: 3, 9: 3, None: 3, 4: 4, 8: 4, 2: 2, 7: 2, 6: 6, 1: 1, 10: 10, 11: 11}
    assert {i for i, r in got.items() if r.kept} == {3, 4, 2, 6, 1, 10, 11}
    assert got[9].group_size == 4 and got[9].text_sha256 == hashlib.sha256(b"a b").hexdigest()


def test_rows_that_repeat_keep_exactly_one(spark):
    rows = exact_dedup.exact_duplicates(_docs(spark, [(1, "a"), (1, "a"), (1, "b")])).collect()
    assert sorted(r.kept for r in rows) == [False, True, True]


def _brute_force_components(texts: dict[int, str]) -> dict[int, int]:
    def of(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    sets, label = {i: of(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_near_duplicates_equal_brute_force(spark):
    texts, base = {}, _words(1, 120)
    for i in range(40):
        words = list(base)
        for k in range(i % 7):
            words[(17 * k + i) % 120] = f"new{i}-{k}"
        texts[i] = " ".join(words)
    texts |= {100: "One two", 101: "one\ttwo", 102: "one two three", 103: None, 104: "", 105: " \n", 106: "a b c d e f g h",
              107: "a b c d e f g h i", 108: "é É"}
    got = near_dedup.near_duplicates(_docs(spark, texts.items())).collect()
    assert {r.doc_id: r.component_id for r in got} == _brute_force_components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(texts)


def test_no_link_between_very_short_texts_is_lost(spark):
    texts = {}
    for pair in range(3000):  # eight words and the first seven of them: 3 of 4 shingles in common
        words = [f"{pair}.{k}" for k in range(8)]
        texts |= {2 * pair: " ".join(words), 2 * pair + 1: " ".join(words[:7])}
    got = near_dedup.near_duplicates(_docs(spark, texts.items()))
    assert got.where("component_id <> doc_id - doc_id % 2").isEmpty() and got.where("kept").count() == 3000


def test_estimates_follow_true_similarity():
    rng = np.random.default_rng(3)
    shared, own = (np.sort(rng.integers(0, 2**63, n, dtype=np.uint64)) for n in (3000, 1000))
    a, b = np.union1d(shared, own[:500]), np.union1d(shared, own[500:])
    sketches = np.stack([near_dedup.sketch(a)])
    estimate = near_dedup.estimated_similarity(sketches, np.array([len(a)]), near_dedup.sketch(b), len(b))[0]
    assert abs(estimate - 0.75) < 0.2


def test_shared_lines_go_everywhere_or_nowhere(spark):
    texts = [(i, f"Common line\nown {i}\n\n COMMON LINE\t") for i in range(10)]
    texts += [(20 + i, f"rare line\nowner {i}") for i in range(9)] + [(40, None), (41, ""), (42, "common line")]
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(_docs(spark, texts)).collect()}
    keys = Counter(k for _, t in texts for k in {line_dedup.line_key(x.encode()) for x in (t or "").split("\n")})
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not line_dedup.line_key(x.encode()) or keys[line_dedup.line_key(x.encode())] < 10]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert got[42].text == "" and got[0].row == "r"


def test_perfect_hash_answers_for_members_and_strangers():
    hashes = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 20_000)
    shard = line_dedup.Shard.unpack(line_dedup.build_shard(hashes, np.arange(20_000)))
    assert (shard.document_counts(hashes) == np.arange(20_000)).all()
    assert np.count_nonzero(shard.document_counts(hashes + 1)) < 20


@pytest.mark.parametrize("operator", [exact_dedup.exact_duplicates, near_dedup.near_duplicates, line_dedup.drop_shared_lines])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(_docs(spark, []).limit(0)).count() == 0


def test_shingles_ignore_the_batch_they_are_in():
    import pyarrow as pa
    texts = ["a b c d e f", None, "", "A b C d e f", "x", "a b c d e f"]
    hashes, cuts = shingles.shingle_hashes(*shingles.text_buffer(pa.array(texts)))
    rows = [hashes[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])]
    assert [len(r) for r in rows] == [2, 0, 0, 2, 1, 2] and rows[0] == rows[3] == rows[5]
