"""Fingerprints, tokens, personal data, quality, mixing, urls and page texts on small made-up rows."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.llm import bpe, fingerprints, line_dedup, mixing, page_text, personal_data, quality, url_filter


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return bpe.word_tokenizer_path()


def test_merges_are_compiled_in_a_table_of_bits():
    letters = [chr(c) for c in range(ord("!"), ord("!") + 60)]
    pairs = [(a, b) for a in letters for b in letters]
    merges = pairs + [(a + b, letters[(i + 1) % 60]) for i, (a, b) in enumerate(pairs)]
    vocabulary = {label: i for i, label in enumerate([*letters, *[a + b for a, b in merges]])}
    tracemalloc.start()
    automaton = bpe.MergeAutomaton(vocabulary, merges)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(automaton.table) < 3_000_000 and peak < 12_000_000


def test_tokens_equal_those_of_the_tokenizers_library(tokenizer_path):
    from tokenizers import Tokenizer
    library, own = Tokenizer.from_file(tokenizer_path), bpe.TextEncoder(json.loads(bpe.read_specification(tokenizer_path)))
    parts = ["a", "th", "in", "NNNN", "ß", "É", "é", "İ", "Σ", "'s", "'LL", "1²", " ", "\t", "\x1c", "\x85", "　",
             "<|endoftext|>", "<|", "日本", "!!", "ﬁ", "\n", "_"]
    rng = random.Random(1)
    texts = ["", "a" * 3000, *("".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(3000))]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        packed = own.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == expected, text
        assert own.decode(packed) == library.decode(expected, skip_special_tokens=False)


def test_merge_automaton_against_library_on_made_up_words(tokenizer_path):
    from tokenizers import Tokenizer
    library, own = Tokenizer.from_file(tokenizer_path), bpe.TextEncoder(json.loads(bpe.read_specification(tokenizer_path)))
    library.no_truncation()
    rng = random.Random(5)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 40))) for letters in ("o", "aeost", "thein", ".!-", "abcdefghijklmnop", "éüñø漢字")
             for _ in range(2000)]
    expected = [code.ids for code in library.encode_batch(words, add_special_tokens=False)]
    assert [np.frombuffer(own.encode(word), "<u4").tolist() for word in words] == expected


def test_merges_that_make_one_token_twice_are_refused():
    vocabulary = {"a": 0, "b": 1, "ab": 2, "ba": 3, "aba": 4}
    with pytest.raises(ValueError, match="same token"):
        bpe.MergeAutomaton(vocabulary, [("a", "b"), ("b", "a"), ("ab", "a"), ("a", "ba")])


def test_tokenise_keeps_rows_and_columns(spark, tokenizer_path):
    docs = spark.createDataFrame([(1, "hello world", "x"), (1, None, "y"), (None, "", None)], "doc_id long, text string, decoded string")
    got = bpe.tokenise(docs, tokenizer_path)
    assert got.columns == ["doc_id", "text", "tokens", "n_tokens", "decoded"]
    assert sorted(r.decoded for r in got.collect()) == ["", "", "hello</w> world</w>"]


def test_edited_texts_and_likeness(spark):
    texts = {i: " ".join(f"w{(i * k) % 97}" for k in range(1, 200)) for i in range(1, 30)} | {40: None, 41: "one", 42: "two words"}
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    order = sorted(texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        edited = fingerprints.edited_text(texts[i] or "", texts[following] or "")
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(texts[i] or "")
    own, changed = (fingerprints.unpacked(f)[None] for f in (got[5].fingerprint, got[5].edited_fingerprint))
    assert abs(fingerprints.likeness(own, changed)[0] - got[5].near_edited) < 1e-9


def test_few_shingles_do_not_agree_by_chance():
    prints = fingerprints.fingerprints(pa.array(["one two", "one two", "three four", "five"]))
    assert fingerprints.likeness(prints[:1], prints[1:2])[0] == 1
    assert fingerprints.likeness(prints[:1], prints[2:3])[0] < 0.2


def test_personal_data_spans(spark):
    # Made-up addresses and numbers; the card and account numbers are public test values.
    text = ("é mail bob@example.org, +1 (555) 010-9999 card 4111 1111 1111 1111 no 4111111111111112 "
            "ip 10.0.0.1 and 300.1.1.1 iban GB82 WEST 1234 5698 7654 32")
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, found int")
    got = {r.doc_id: r.found for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in got[1]] == [
        ("email", "bob@example.org"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1"),
        ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert got[2] == got[3] == []


def test_urls_follow_the_longest_rule_then_reputation(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.Example.org/es/1"), (2, "http://x.org/es/"), (3, "http://example.org/en/12?x"), (4, "http://good.net/a"),
         (5, "http://bad.net/a"), (6, None), (7, "no url"), (8, "http://x.com/de/?q=://y.org/")]
        + [(i, f"http://{'good' if i % 2 else 'bad'}.net/{i}") for i in range(100, 300)], "page_id long, url string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100, 300)] + [(None, 1), (4, None)], "page_id long, good int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, labels).collect()}
    assert got[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[2][2:] == ("org/", "allow") and got[3][2:] == ("example.org/en/1", "block") and got[8][1:3] == ("/de/", "com/de/")
    assert got[4][3] == "allow" and got[5][3] == "block" and got[6][:3] == got[7][:3] == ("", "", None)


def test_quality_is_learnt_without_held_out_labels(spark):
    rng = random.Random(2)
    def text(good):
        words = ["".join(rng.choices("aeiourstn", k=rng.randint(2, 8))) for _ in range(60)]
        return " ".join(words) if good else " ".join(f"{w.upper()}!!" for w in words)
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, label int")
    got = quality.quality_report(docs, labels).join(labels, "doc_id").where("held_out")
    assert got.where("predicted = label").count() > 0.97 * got.count() > 200
    assert quality.score_quality(docs, labels).where("score between 0 and 1").count() == 902


@pytest.mark.parametrize("head_words", [0, 7, 1000])
def test_pooled_word_vectors_against_plain_sums(spark, monkeypatch, head_words):
    monkeypatch.setattr(quality, "HEAD_WORDS", head_words)
    rng = random.Random(4)
    texts = [None, "", "one", *(" ".join(rng.choices([f"w{chr(97 + i)}" for i in range(26)], k=rng.randint(1, 60))) for _ in range(80))]
    rows = [*enumerate(texts), (5, texts[5]), (5, texts[5]), (None, "one wa")]
    docs = spark.createDataFrame(rows, "doc_id long, body string").withColumn("k", F.xxhash64("body"))

    spelt = [[int(w) for w in quality._tokens(pa.array([text], pa.string()))[0]] for _, text in rows]
    def entries(word):
        vector = np.zeros(quality.DIMENSIONS)
        for i in range(quality.INDEX_ENTRIES):
            code = (word >> 8 * i) % (2 * quality.DIMENSIONS)
            vector[code % quality.DIMENSIONS] += 1 if code < quality.DIMENSIONS else -1
        return vector
    def around(words, i):
        return sum((entries(words[j]) for j in range(max(i - 2, 0), min(i + 3, len(words))) if j != i), np.zeros(quality.DIMENSIONS))
    sums = {}
    for words in spelt:
        for i, word in enumerate(words):
            sums[word] = sums.get(word, 0) + around(words, i)
    vectors = {word: np.rint(127 * v / max(np.linalg.norm(v), 1e-9)) / 127 for word, v in sums.items()}
    expected = {}
    for (doc_id, text), words in zip(rows, spelt):
        mean = sum((vectors[w] for w in words), np.zeros(quality.DIMENSIONS)) / max(len(words), 1)
        fit = sum(vectors[w] @ around(words, i) for i, w in enumerate(words)) / max(len(words), 1)
        expected[doc_id] = [*mean, np.linalg.norm(mean), fit, np.log(max(len(words), 1))]

    got = quality.pooled(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(doc_id) for doc_id, _ in rows)
    for row in got:
        assert np.allclose(row.features, expected[row.doc_id], atol=0.01), row.doc_id


def shuffled_bytes(plan):
    """Bytes that all exchanges of a plan wrote when it ran."""
    inner = {"AdaptiveSparkPlan": "executedPlan", "ShuffleQueryStage": "plan", "ResultQueryStage": "plan"}.get(plan.nodeName())
    if inner:
        return shuffled_bytes(getattr(plan, inner)())
    written, below = plan.metrics().get("shuffleBytesWritten"), plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(shuffled_bytes(below.apply(i)) for i in range(below.size()))


def test_words_outside_the_frequent_ones_take_few_bytes_to_shuffle(spark, monkeypatch):
    monkeypatch.setattr(quality, "HEAD_WORDS", 0)
    rng = random.Random(6)
    rows = [(i, " ".join("".join(rng.choices("aeiourstn", k=5)) for _ in range(200))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, body string").withColumn("k", F.xxhash64("body")).coalesce(1)
    pooled = quality.pooled(docs)
    assert len(pooled.collect()) == 400
    assert 0 < shuffled_bytes(pooled._jdf.queryExecution().executedPlan()) < 45 * 400 * 200


def test_training_sample_is_that_of_a_plain_sort(spark):
    rows = spark.range(3 * quality.TRAINING_ROWS).select(F.col("id").alias("doc_id"), (F.col("id") % 7).alias("k"))
    plain = rows.orderBy(F.xxhash64("doc_id", "k")).limit(quality.TRAINING_ROWS)
    got = quality._training_sample(rows)
    assert got.count() == quality.TRAINING_ROWS and got.exceptAll(plain).isEmpty()


def test_raking_gives_every_small_source_its_own_target(spark):
    rng = random.Random(3)
    cells = spark.createDataFrame(
        [(f"s{i}", lang, topic, rng.randint(1, 20) * (5000 if i == 0 else 7 if i == 1 else 1)) for i in range(400) for lang in ("en", "de")
         for topic in ("a", "b", "c")], "source string, lang string, topic string, n long")
    shares = {k: mixing.tempered_shares(cells, k) for k in mixing.KINDS}
    weighted = mixing.raked(cells, shares).toPandas()
    tokens = weighted.n * weighted.weight
    for kind in mixing.KINDS:
        wanted = shares[kind].toPandas().set_index(kind).share
        off = tokens.groupby(weighted[kind]).sum() / weighted.n.sum() / (wanted / wanted.sum())
        assert abs(off - 1).max() < 0.005


def test_columns_with_any_name_pass_through(spark, tokenizer_path):
    docs = spark.createDataFrame([(1, "one two", "en", "x", 5)], "doc_id long, text string, lang string, source string, `my-col` int")
    for found in (mixing.mix_sources(docs), fingerprints.add_fingerprints(docs), line_dedup.drop_shared_lines(docs),
                  bpe.tokenise(docs, tokenizer_path)):
        assert found.first()["my-col"] == 5


def test_sampling_moves_shares_toward_targets(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 4 > 0, "big").otherwise("small").alias("source"), F.lit("en").alias("lang"),
        F.concat_ws(" ", *[F.xxhash64("id", F.lit(k)).cast("string") for k in range(12)]).alias("text"))
    topic = {t: 1 / len(mixing.TOPICS) for t in mixing.TOPICS}
    got = mixing.mix_sources(docs, mixing.Targets({"big": 0.5, "small": 0.5}, {"en": 1.0}, topic)).where("sampled")
    assert abs(got.where("source = 'big'").count() / got.count() - 0.5) < 0.05


def test_main_text_of_pages(spark):
    page = ('<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div><article><h1>A &amp; B</h1>'
            '<p>One <b>two</b>\n three<p>four<div class="comments"><p>me too</p></div><script>var x="</p>"</script></article>'
            '<form>Search</form><footer>&copy; site</footer>')
    pages = spark.createDataFrame([(1, "http://a.org/1", page), (2, None, None), (3, "x", ""), (3, "x", "plain &lt; text")],
                                  "page_id long, url string, html string")
    got = sorted((r.page_id, r.text, r.n_chars) for r in page_text.extract_main_text(pages).collect())
    assert got == [(1, "A & B\nOne two three\nfour", 24), (2, "", 0), (3, "", 0), (3, "plain < text", 12)]


@pytest.mark.parametrize("extra", [
    '<section id="comments-section"><p>no</p></section>', '<div class="comment-body">no</div>', '<ol class="commentlist"><li>no</ol>',
    '<div class="user-comments"><article class="comment">no</article></div>', '<aside><article>no</article></aside>',
    '<div class="related-posts"><article>no</article></div>'])
def test_reader_comments_and_sidebars_go(extra):
    page = f'<body class="has-comments"><div class="post comments-open"><article>Story.</article>{extra}</div></body>'
    assert page_text.main_text(page, set()) == "Story."


def test_repeated_branches_without_telling_names_are_removed(spark):
    rows = [(i, f"http://a.org/{i}", f"<body><div><span>All rights reserved</span></div><section>Story number {i}</section></body>")
            for i in range(30)]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == f"Story number {r.page_id}" for r in got)


def _main_texts(spark, pages):
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    return {r.page_id: r.text for r in page_text.extract_main_text(rows).collect()}


def test_names_shift_what_is_measured(spark):
    wrapped = "<body><div class='{}'><{}>Story number {}</{}></div><div class='post'>Please log in</div></body>"
    pages = [(i, f"http://a.org/{i}", wrapped.format("site has-sidebar", "section", i, "section")) for i in range(9)]
    pages += [(i, f"http://b.org/{i}", wrapped.format("sidebar", "article", i, "article")) for i in range(10, 19)]
    pages += [(i, f"http://c.org/{i}", f"<body><p>Story number {i}</p><div class='ad'>Buy {i}</div></body>") for i in range(20, 29)]
    pages += [(30, "http://d.org/", "<body><div class='content-sidebar-wrap'>Story number 30</div></body>")]
    assert _main_texts(spark, pages) == {i: f"Story number {i}" for i, _, _ in pages}


def test_copies_of_a_page_count_once(spark):
    page = "<body><div><span>All rights reserved</span></div><section>Story number {}</section><div class='ad'>Buy {}</div></body>"
    pages = [(i, f"http://a.org/{i}", page.format(1, i)) for i in range(5)]
    pages += [(i, f"http://b.org/{i}", page.format(i // 2, i)) for i in range(10, 14)]
    got = _main_texts(spark, pages)
    assert all(got[i].endswith("Story number 1") for i in range(5))
    assert [got[i] for i in range(10, 14)] == ["Story number 5", "Story number 5", "Story number 6", "Story number 6"]


def test_deeply_nested_elements_have_places_of_their_own(spark):
    page = "<body>" + "<div>" * 30 + "<section>Story number {}</section><div>All rights reserved</div>" + "</div>" * 30
    pages = [(i, f"http://a.org/{i}", page.format(i)) for i in range(9)]
    assert _main_texts(spark, pages) == {i: f"Story number {i}" for i, _, _ in pages}


def test_hosts_under_two_part_suffixes_learn_from_their_domain(spark):
    sites = [(f"www.site{d}.co.uk", int(d % 2)) for d in range(10)]
    outcomes = spark.createDataFrame([site for site in sites for _ in range(20)], "host string, good int")
    hosts = spark.createDataFrame([("news.site1.co.uk",), ("news.site2.co.uk",), ("a.example.org",)], "host string")
    got = {r.host: r.good_share for r in url_filter.host_reputation(outcomes, hosts).collect()}
    assert got["news.site1.co.uk"] > 0.8 and got["news.site2.co.uk"] < 0.2


def test_accounts_end_at_their_country_length_and_need_context(spark):
    # Public example account numbers in made-up sentences.
    texts = ["to AT61 1904 3002 3457 3201 BIC", "accounts AT61 1904 3002 3457 3201 BE68 5390 0754 7034 2024",
             "IBAN GB82WEST12345698765432", "part AT61 1904 3002 3457 3201 in stock"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [r.text[s.start:s.end] for s in r.found if s.kind == "iban"]
           for r in personal_data.find_personal_data(docs).collect()}
    assert got == {0: ["AT61 1904 3002 3457 3201"], 1: ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034"],
                   2: ["GB82WEST12345698765432"], 3: []}


def test_personal_data_in_long_texts_equals_plain_search(spark):
    rng = random.Random(12)
    parts = ["a.b@c-d.org", "x@y", "10.0.0.256", "192.168.0.1", "+49 (30) 1234-5678", "4111 1111 1111 1111", "4111-1111-1111-1112", "é", "phone", "\n", "word", "12"]
    texts = [" ".join(rng.choices(parts, k=n)) for n in (0, 1, 5, 40, 300, 129, 2000)]
    plain = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and _luhn(re.sub(r"\D", "", m))),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15)]
    got = {r.doc_id: r for r in personal_data.personal_data_report(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, pattern, check) in enumerate(plain)
                       for m in re.finditer(pattern, text) if check(m[0]))
        assert got[i].base_sha256 == hashlib.sha256(",".join(s for _, _, s in spans).encode()).hexdigest()


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
