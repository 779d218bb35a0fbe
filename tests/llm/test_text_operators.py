"""Quality, tokens, personal data, URLs and mixing: brute force, round trips and held-out accuracy."""

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import tiktoken
from odd_documents import frame, odd_rows, prose
from pyspark.sql import functions as F

from pubsheets.llm import byte_bpe, mixing, personal_data, quality_classifier, quality_rules, token_counts, url_filters
from pubsheets.llm.tagger import Tagger, reconcile

LABELS = "doc_id long, quality int"


def counts_of(text):
    text = text or ""
    w = [x for x in re.split(r"[\x20\x09-\x0D]+", text) if x]
    seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    covered = {k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_brute_force(spark):
    texts = [t for _, t, *_ in odd_rows()] + ["a b c d e " * 3 + "f", "q\nq\nr\n \n\n", "##|<>&%$* x", "a b c d e f a b c d e"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in df.select("i", quality_rules.text_counts(F.col("text")).alias("c")).collect():
        assert tuple(r["c"][n] for n in names) == counts_of(texts[r["i"]]), texts[r["i"]]


def test_binomial_probability_is_exact(spark):
    df = spark.createDataFrame([(k, n) for n in (5, 300, 3000) for k in range(7)], "k int, n int")
    for r in df.withColumn("p", quality_rules.binomial_at_most(F.col("k"), F.col("n"), 0.01)).collect():
        want = sum(math.comb(r["n"], i) * 0.01**i * 0.99 ** (r["n"] - i) for i in range(r["k"] + 1)) if r["k"] <= r["n"] * 0.01 else 1
        assert abs(r["p"] - want) < 1e-9


def test_cutoffs_reject_junk_keep_good_documents_and_need_enough_labels(spark):
    good = [(i, prose(i, 40), "en", "a") for i in range(900)]
    junk = [(5000 + i, " ".join(w + "***" for w in prose(i, 40).split()), lang, "a") for i, lang in enumerate(["en", "fr"] * 5)]
    docs = frame(spark, good + junk + odd_rows())
    labels = spark.createDataFrame([(i, 1) for i in range(900)] + [(5000, 0), (None, 1), (1, None), (77777, 1)], LABELS)
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert ids >= set(range(9, 900))
    # French has no labelled documents, so only the base rules apply there.
    assert {i for i in ids if i and i >= 5000} == {i for i, _, lang, _ in junk if lang == "fr"}
    assert quality_rules.keep_good(docs.limit(0), labels.limit(0)).count() == 0


def test_classifier_on_held_out_documents(spark):
    good = [(i, prose(i, 30 + i % 200), "en", "a") for i in range(400)]
    bad = [(1000 + i, prose(i, 30 + i % 200).upper() + "!!" * (i % 9), "en", "a") for i in range(400)]
    table = quality_classifier.with_statistics(frame(spark, good + bad + odd_rows())).cache()
    labels = table.filter("id % 2 = 0").withColumn("quality", F.when(F.col("id") < 1000, 1).otherwise(0))
    model = quality_classifier.fit(labels)
    rows = quality_classifier.with_scores(table, model).collect()
    assert len(rows) == 800 + len(odd_rows()) and all(0 <= r["score"] <= 1 for r in rows)
    held = [(r["id"], r["score"]) for r in rows if r["id"] and r["id"] % 2 and r["id"] > 10]
    assert sum((s >= 0.7) == (i < 1000) for i, s in held) > 0.98 * len(held)
    assert quality_classifier.fit(labels.limit(0)).otherwise == 0.5
    assert quality_classifier.fit(labels.filter("quality = 1")).otherwise == 1


def test_encoding_equals_tiktoken_and_decodes_back(spark):
    path = byte_bpe.default_vocabulary()
    tokens = byte_bpe.read_ranks(path)
    own = tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    r, codec = random.Random(4), byte_bpe.Codec(tokens)
    odd = ["".join(chr(r.choice([32, 10, 9, 0x85, 0xA0, 0x1C, r.randrange(33, 0x600), r.randrange(0x1F300, 0x1F700)])) for _ in range(80))
           for _ in range(400)]
    for t in odd + ["<|endoftext|>", " ", "\n\n  x", "it's WE'LL"]:
        ids = codec.encode(t)
        assert ids == own.encode_ordinary(t) and codec.decode(ids) == t.encode()
    df = frame(spark)
    got = byte_bpe.encode(df, path)
    assert got.columns == [*df.columns, "token_ids"]
    assert Counter((x["doc_id"], tuple(x["token_ids"])) for x in got.collect()) == Counter(
        (i, tuple(own.encode_ordinary(t or ""))) for i, t, *_ in odd_rows())


def test_encoding_keeps_odd_columns(spark):
    df = frame(spark).selectExpr("*", "1 as `a.b`", "'old' as token_ids")
    got = byte_bpe.encode(df, byte_bpe.default_vocabulary())
    assert got.columns == df.columns and got.schema["token_ids"].dataType.typeName() == "array"
    assert mixing.mix(df).columns == df.columns and mixing.mix(df).count() > 0


def test_section_tokens_add_up_to_the_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    own = tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(byte_bpe.read_ranks(path))},
                            special_tokens={}).encode_ordinary
    rows = [(i, t, "en", "a") for i, (_, t, *_) in enumerate(odd_rows())] + [(90, "one two\n\n\n  three\nfour", "en", "a")]
    got = token_counts.section_tokens(frame(spark, rows), token_counts.lines(F.col("text")), path).collect()
    for i, t, *_ in rows:
        parts = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["section"])
        assert "".join((t or "")[r["start"] : r["end"]] for r in parts) == (t or "")
        assert sum(r["n_tokens"] for r in parts) == len(own(t or ""))
    # White space alone, long enough to exhaust a recursive matcher.
    wide = token_counts.section_tokens(frame(spark, [(1, " " * 2_000_000 + "x", "en", "a")]), F.array("text"), path).collect()
    assert [r["end"] for r in wide] == [2_000_001] and wide[0]["n_tokens"] > 1
    fields = token_counts.section_tokens(frame(spark, [(1, "lo world", "hel", None)]), F.array("lang", "text", "source"), path)
    assert [(r["start"], r["end"], r["n_tokens"], r["n_crossing"]) for r in fields.orderBy("section").collect()] == [
        (0, 3, 0, 0), (3, 11, 2, 1), (11, 11, 0, 0)]


def test_patterns_and_tagger_find_personal_data(spark):
    # Addresses, numbers and keys are made up for the test.
    text = "é a.b@c-d.org. 10.0.0.256 10.0.0.1, 4111 1111 1111 1111 +1 (555) 555-0100 x@y a@b.c_d@e.f"
    found = [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "a.b@c-d.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100"),
                     ("email", "a@b.c"), ("email", "_d@e.f")]
    assert personal_data.pattern_spans("1" * 100_000 + "a" * 100_000 + "@") == []
    r = random.Random(77)
    examples = [personal_data.example(r) for _ in range(400)]
    tagger = personal_data.trained_tagger()
    got = {(i, *s) for i, own in enumerate(tagger.find([t for t, _ in examples])) for s in own}
    gold = {(i, *s) for i, (_, own) in enumerate(examples) for s in own}
    assert len(got & gold) > 0.88 * max(len(got), len(gold))
    long = "word " * 100 + 'token = "' + "0a1b2c3d" * 5 + '" ' + "more " * 30
    docs = frame(spark, odd_rows() + [(60, long, "en", "a")])
    rows = {x["doc_id"]: x for x in personal_data.personal_data(docs).collect()}
    assert len(rows) == len({i for i, *_ in odd_rows()}) + 1
    assert [(s["kind"], long[s["start"] : s["end"]]) for s in rows[60]["added"]] == [("secret", "0a1b2c3d" * 5)]
    assert rows[2]["patterns"] == rows[2]["added"] == []


def test_very_long_runs_and_lists_of_personal_data():
    # Addresses are made up for the test.
    assert personal_data.pattern_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    assert personal_data.pattern_spans("1" * 5000 + ".1.1.1") == []
    spans = [(k, 10 * i, 10 * i + 7) for i in range(100_000) for k in ("email", "phone")]
    assert reconcile(spans) == [(k, a, b) for k, a, b in spans if k == "email"]
    text = "a@b.org " * 100_000
    known = personal_data.pattern_spans(text)
    assert len(known) == 100_000 and personal_data.added_spans(Tagger(personal_data.KINDS, hidden=2), [text], [known]) == [[]]


def test_long_texts_are_tagged_like_short_ones():
    # Keys are made up for the test.
    value, tagger = "0a1b2c3d" * 5, personal_data.trained_tagger()
    for before in range(0, 2000, 97):
        text = "word " * (before // 5) + f'token = "{value}"' + " more" * 300
        assert value in [text[a:b] for _, a, b in tagger.find([text, "x", ""])[0]], before


def test_decoding_equals_a_plain_search():
    r = np.random.default_rng(1)
    tagger = Tagger(("a", "b"), hidden=3, seed=2)
    tagger.p["next"] = r.normal(size=(5, 5)).astype(np.float32)
    tagger.p["out"] *= 20
    x = r.integers(0, 100, (5, 40)).astype(np.uint8)
    _, scores = tagger._scores(x)
    for k, tags in enumerate(tagger.decode(x).T):
        value = lambda path: sum(scores[t, k, p] for t, p in enumerate(path)) + sum(tagger.p["next"][a, b] for a, b in itertools.pairwise(path))
        assert abs(value(tags) - max(map(value, itertools.product(range(5), repeat=5)))) < 1e-4


def test_reading_gives_the_scores_that_training_sees():
    r = np.random.default_rng(4)
    tagger = Tagger(("a", "b"), hidden=6, seed=3)
    tagger.p["bias"] = r.normal(size=5).astype(np.float32)
    for shape in ((1, 1), (37, 3), (480, 21)):
        x = r.integers(0, 100, shape).astype(np.uint8)
        assert np.allclose(tagger._read(x).transpose(0, 2, 1), tagger._scores(x)[1], atol=1e-4), shape


def test_copies_follow_a_poisson_distribution(spark):
    for rate in (0.3, 4.0, 90.0, 20_000.0, 2_000_000.0):
        row = spark.range(1).select(mixing.poisson_steps(F.lit(rate)).alias("s")).first()["s"]
        for i in range(0, len(row["steps"]), max(1, len(row["steps"]) // 50)):
            n = row["first"] + i
            # The distribution function, summed downwards from n until nothing is added.
            want, k, log_p = 0.0, n, n * math.log(rate) - rate - math.lgamma(n + 1)
            while k >= 0 and (k > rate or log_p > -60):
                want, log_p, k = want + math.exp(log_p), log_p + math.log(max(k, 1)) - math.log(rate), k - 1
            assert abs(row["steps"][i] - want) < 1e-6, (rate, n)
    copies = mixing.mix(spark.createDataFrame([(i, "x" * (100 if i < 20_000 else 50), "ab"[i // 20_000]) for i in range(22_000)],
                                              "doc_id long, text string, source string"), weights={"a": 10, "b": 1})
    n = Counter(Counter(r["doc_id"] for r in copies.select("doc_id", "source").collect() if r["source"] == "a").values())
    rate = 10 / 11 * (2_000_000 + 100_000) / 2_000_000
    for k in range(1, 5):
        want = 20_000 * math.exp(-rate) * rate**k / math.factorial(k)
        assert abs(n[k] - want) < 5 * math.sqrt(want), k


def test_tagger_finds_addresses_and_passwords_without_digits():
    # Addresses and passwords are made up for the test.
    values = ["jane.doe [at] mail [dot] com", "anna7 [at] hospital [dot] example.org", "correct-horse-battery"]
    around = "The garden was quiet in winter and the letter lay at the window. " * 3
    texts = [f"{around}{before}{v} {around}" for before, v in zip(("Write to ", "Write to ", "password: "), values)]
    found = personal_data.added_spans(personal_data.trained_tagger(), texts, [[]] * 3)
    assert [[t[a:b] for _, a, b in spans] for t, spans in zip(texts, found)] == [[v] for v in values]


def test_globs_equal_regular_expressions_and_host_rules(spark):
    r = random.Random(5)
    globs = ["*.a/**", "**b/*", ".a*b", "**", "*", "a**b*a", "/**/", ""]
    texts = ["".join(r.choices("ab./", k=r.randrange(0, 12))) for _ in range(500)] + [""]
    hit = url_filters.Globs([url_filters.parts(g) for g in globs]).match([t.encode() for t in texts])
    for k, g in enumerate(globs):
        pattern = re.escape(g).replace(r"\*\*", ".*").replace(r"\*", "[^/]*")
        assert hit[:, k].tolist() == [re.fullmatch(pattern, t) is not None for t in texts], g
    urls = {"http://www.EXAMPLE.com/en/x?q": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
            "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
            "http://notexample.com": ("notexample.com", "", None, "allow"), "x.com/en/": ("", "", None, "allow"), None: ("", "", None, "allow"),
            "http://t.ads.org/p": ("t.ads.org", "/p", None, "block"), "http://b.net/fr/a/b.html#c": ("b.net", "/fr/a/b.html", "net/fr/", "block")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_filters.judge_urls(pages).orderBy("page_id").collect()
    assert [tuple(x)[1:] for x in got] == list(urls.values())


def test_mixing_reaches_its_weights_and_repeats_itself(spark):
    rows = [(i, prose(i, 20), "en", "abc"[min(2, i % 6)]) for i in range(6000)]
    docs = frame(spark, rows + odd_rows())
    mixed = mixing.mix(docs, weights={"a": 1, "b": 1, "c": 2}, copy_col="copies")
    assert mixed.columns == [*docs.columns, "copies"]
    first = sorted((r["doc_id"], r["copies"]) for r in mixed.select("doc_id", "copies").collect() if r["doc_id"] and r["doc_id"] > 10)
    again = mixing.mix(docs.repartition(5), weights={"a": 1, "b": 1, "c": 2}, copy_col="copies")
    assert first == sorted((r["doc_id"], r["copies"]) for r in again.select("doc_id", "copies").collect() if r["doc_id"] and r["doc_id"] > 10)
    plain = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    share = {r[0]: r[1] for r in mixing.mix(plain, weights={"a": 1, "b": 1, "c": 2}).groupBy("source").agg(F.sum(F.length("text"))).collect()}
    total = sum(share.values())
    assert all(abs(share[s] / total - w) < 0.03 for s, w in {"a": 0.25, "b": 0.25, "c": 0.5}.items())
    assert mixing.mix(docs.limit(0)).count() == 0
