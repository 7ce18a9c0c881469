"""Corpus operators on small rows made here, odd ones included, against brute force or known answers."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from rowtap.llm import bpe, licenses, line_dedup, mixing, nearest, ngram_join, quality, revisits, url_rules
from rowtap.llm.components import components

DOCS = "doc_id bigint, text string, lang string, source string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def prose(seed: int, n: int) -> str:
    """Invented words, for tests only."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "ne", "tor", "lis", "mu"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_bpe_equals_the_reference_procedure(ranks):
    vocabulary = bpe.Vocabulary(ranks)
    known = tiktoken.Encoding(
        "known", pat_str=PATTERN, mergeable_ranks={b: r for r, b in vocabulary.bytes.items()}, special_tokens={}
    )
    draw = random.Random(3)
    letters = ["ab", " \n\t", "-=_*", "thereandtion", "éß日本🙂a ", "   \x1c\x85a1.\n", "'sdtrevml ", " aB1.,"]
    for _ in range(3000):
        text = "".join(draw.choices(draw.choice(letters), k=draw.choice((0, 1, 5, 40, 200))))
        ids = vocabulary.encode(text)
        assert list(ids) == known.encode_ordinary(text)
        assert vocabulary.decode(ids.tolist()) == text.encode()


def test_bpe_columns(spark, ranks):
    rows = [(1, "Hello there.", "x"), (2, None, "y"), (3, "", "z"), (3, "", "z"), (None, "a" * 50_000, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, token_ids string")
    got = bpe.decode_ids(bpe.encode_texts(df, ranks), ranks)
    assert got.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert sorted(map(repr, (bytes(r.decoded).decode() for r in got.collect()))) == sorted(repr(r[1] or "") for r in rows)
    assert bpe.encode_texts(df.limit(0), ranks).count() == 0


def test_nearest_finds_what_brute_force_finds(spark):
    data = np.random.default_rng(1).standard_normal((600, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(1000 + i, rows[40][1]) for i in range(30)]  # ties
    odd = [(2001, None), (2002, [0.0] * 16), (2003, [float("nan")] * 16), (2004, [None] * 16), (None, rows[0][1])]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = nearest.nearest(df, df.where("vec_id % 20 = 0"), k=10, block=200).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
    hits = total = 0
    for q, v in rows:
        if q % 20 == 0:
            near = sorted((-float(np.dot(v, w)), i) for i, w in rows if i != q)[:10]
            hits += len({i for _, i in near} & {found[q, k + 1][0] for k in range(10)})
            total += 10
    assert hits >= 0.9 * total
    assert [found[40, k + 1][0] for k in range(10)] == list(range(1000, 1010))
    assert nearest.nearest(df.limit(0), df).count() == 0


def test_nearest_takes_very_large_and_small_vectors(spark):
    sizes = [1e200, 1e-200, 1.0, 1e-320, 1e307]
    df = spark.createDataFrame([(i, [sizes[i % 5], sizes[i % 5] * (i % 7), 0.0]) for i in range(60)], "vec_id bigint, embedding array<double>")
    got = nearest.nearest(df, df, k=5).collect()
    assert len(got) == 300 and {r.vec_id % 5 for r in got if r.query_id == 2} == {4}


def test_mix_meets_targets_and_limits(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000), ("z", 0)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Of 3150 words, a gets 200 and NULL (fourth, weight 3) 2000, their limits; b gets the rest.
    assert got == {"a": 200.0, "b": 950.0, "z": 0.0, None: 2000.0}
    rows = [(i, prose(i, 20), "en", "ab"[i % 3 > 0]) for i in range(600)] + [(None, None, None, None), (7, "", None, "q")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("mix", F.lit(1)).withColumn("_of", F.lit(2))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    taken = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert taken["a"] == 400 and abs(taken["b"] - 500) < 50
    assert sorted(r.doc_id or -1 for r in mixed.collect()) == sorted(r.doc_id or -1 for r in mixing.mix_sources(docs).collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_url_rules(spark):
    urls = {
        "https://a.example.org/es/1": ("block", "example.org/es/"),
        "http://EXAMPLE.org/en/12?x": ("block", "example.org/en/1"),
        "http://example.org/en/2": ("allow", "org/"),
        "http://notexample.org/es/1": ("allow", "org/"),
        "http://org.net/": ("allow", None),
        "http://x.com/de/": ("block", "com/de/"),
        "http://x.org": ("allow", None),
        "no scheme": ("allow", None),
        None: ("allow", None),
    }
    pages = spark.createDataFrame([(u, "k") for u in urls] * 2, "url string, host string")
    rules = spark.createDataFrame([*url_rules.RULES, (None, None, "block"), ("", "/", "block")], url_rules.RULE_SCHEMA)
    got = url_rules.apply_url_rules(pages, rules).collect()
    assert len(got) == 2 * len(urls) and all(r.host == "k" for r in got)
    assert {r.url: (r.judged.verdict, r.judged.rule) for r in got} == urls
    assert url_rules.apply_url_rules(pages.limit(0), rules).count() == 0


def test_repeated_words_equal_brute_force(spark):
    texts = [" ".join(random.Random(i).choices("abc", k=i)) for i in range(0, 60, 3)] + ["x " * 100, None, "", prose(1, 500)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    for r in quality.measure(df).collect():
        w = (r.text or "").split()
        grams = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        held = Counter(grams)
        assert r.measures.n_repeat_words == len({i + k for i, g in enumerate(grams) if held[g] > 1 for k in range(8)})
        assert r.measures.n_words == len(w)


def test_quality_cutoffs_keep_good_documents(spark):
    tail = spark.range(1).select(quality.binomial_log_tail(F.lit(50), F.lit(2).cast("long"), 0.1)).first()[0]
    assert math.exp(tail) == pytest.approx(sum(math.comb(50, i) * 0.1**i * 0.9 ** (50 - i) for i in range(3)))
    good = [(i, prose(i, 30), "en", "s") for i in range(1200)]
    junk = [(5000 + i, prose(i, 30).replace(" ", "&&& "), "en", "s") for i in range(20)]
    few = [(6000, prose(1, 30).replace(" ", "&&& "), "fr", "s"), (6001, None, None, None), (6002, "short", "en", "s")]
    docs = spark.createDataFrame(good + junk + few, DOCS).withColumn("measures", F.lit(0)).withColumn("kept", F.lit("k"))
    labels = spark.createDataFrame([(i, 1) for i in range(1200)] + [(5000, 0), (None, 1)], "doc_id bigint, quality int")
    kept = quality.filter_quality(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(1200), 6000}
    assert quality.filter_quality(docs.limit(0), labels).count() == 0


def test_quality_cutoffs_keep_their_limit(spark):
    """Of 100 made-up strata, half lose 1.3 % of good documents at any cutoff, and half none."""
    symbols = F.when((F.col("id") % 2 == 1) & (F.rand(5) < 0.013), 100).otherwise(0)
    measures = F.struct(
        F.lit(100).alias("n_words"), F.lit(100).alias("word_chars"), symbols.alias("n_symbols"), F.lit(0).alias("n_upper"),
        F.lit(9).alias("n_lines"), F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"),
    )
    measured = spark.range(150_000).select(F.col("id").alias("doc_id"), (F.col("id") % 100).alias("lang"), measures.alias("measures"))
    cutoffs = quality.safe_cutoffs(measured, measured.select("doc_id", F.lit(1).alias("quality"))).collect()
    assert {r.stratum: r.cutoff for r in cutoffs} == {lang: min(quality.CUTOFFS) for lang in range(0, 100, 2)}


def test_revisits(spark):
    rows = [
        (1, "http://www.A.org/x#f", 0, 200, {"ETag": '"1"', "Content-Length": "4", "Server": "s"}, "body"),
        (2, "https://a.org/x", 500_000, 304, {"etag": 'W/"1"', "Content-Length": "0", "Date": "d"}, None),
        (3, "http://a.org/x", 500_001, 304, {"ETag": '"2"'}, None),
        (4, "http://a.org/y", 5, 304, None, None),
        (5, "http://a.org/x", 600_000, 200, None, "new"),
        (6, "http://a.org/x", 600_000, 304, {}, None),
        (7, None, None, 304, {}, None),
    ]
    df = spark.createDataFrame(rows, "record_id long, url string, s long, status int, headers map<string,string>, body string")
    got = {r.record_id: r for r in revisits.resolve_revisits(df.withColumn("captured_at", F.timestamp_seconds("s"))).collect()}
    assert {i: (r.outcome, r.source_id, r.body) for i, r in got.items()} == {
        2: ("resolved", 1, "body"),
        3: ("changed", 1, None),
        4: ("missing", None, None),
        6: ("unverified", 5, "new"),
        7: ("missing", None, None),
    }
    assert got[2].headers == {"etag": 'W/"1"', "content-length": "4", "server": "s", "date": "d"}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_brute_force(spark, width, percent):
    draw, texts = random.Random(5), [None, "", " ", "one", "ONE", "two words", "two words"]
    for i in range(40):
        words = prose(i, draw.choice((8, 30, 200))).split()
        for _ in range(6):
            texts.append(" ".join(words))
            words[draw.randrange(len(words))] = prose(draw.random(), 1)
    ids = draw.sample(range(10_000), len(texts))
    grams = []
    for t in texts:
        w = (t or "").lower().split()
        grams.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    first = dict(zip(ids, ids))
    for _ in range(8):
        for i, a in zip(ids, grams):
            for j, b in zip(ids, grams):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    first[i] = first[j] = min(first[i], first[j])
    df = spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string")
    for task_size in (ngram_join.TASK_SIZE, 300):  # the second cuts groups into blocks
        got = ngram_join.similar_groups(df, width, percent, task_size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(g), first[i]) for i, g in zip(ids, grams)}


def test_drop_similar_keeps_one_of_each_group(spark):
    rows = [(3, prose(1, 90), "en", "s"), (1, prose(1, 90), "fr", "s"), (2, prose(2, 90), "en", "s"), (None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("_key", F.lit(1))
    kept = ngram_join.drop_similar(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, None}
    assert ngram_join.drop_similar(docs.limit(0)).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {95: 90, 100: 90}


def test_licenses(spark):
    notices = spark.createDataFrame(licenses.NOTICES, "license string, notice string")
    long = max((n for license, n in licenses.NOTICES if license == "MIT"), key=len)
    rows = [(1, prose(1, 100) + " " + long.replace("free of charge", "free, of charge") + " " + prose(2, 50)), (2, prose(3, 100)),
            (3, "released UNDER the MIT license"), (3, None), (4, ""), (5, "x\n" + "Licensed under CC BY-NC 4.0." + "\n" + prose(4, 9))]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string"), notices).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "MIT"), (3, "MIT"), (5, "CC-BY-NC-4.0")}


def test_each_notice_names_its_license_alone(spark):
    def grams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    # Also with another version number, which is another license then.
    texts = [n for _, n in licenses.NOTICES] + [re.sub(r"\d", "7", n) for _, n in licenses.NOTICES if re.search(r"\d", n)]
    texts.append("all rights\n reserved-- ALL RIGHTSRESERVED small rights reserved")
    texts = [f"{prose(i, 30)}\n{text}\n{prose(i + 1, 20)}" for i, text in enumerate(texts)]
    want = {
        (i, license)
        for i, text in enumerate(texts)
        for license, notice in licenses.NOTICES
        if len(grams(notice) & grams(text)) >= 0.8 * len(grams(notice)) or (license == "All rights reserved" and re.search(r"\ball\W+rights\W+reserved\b", text.lower()))
    }
    notices = spark.createDataFrame(licenses.NOTICES, "license string, notice string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(docs, notices).collect()}
    assert got == want
    named = range(len(licenses.NOTICES))
    assert {(i, license) for i, license in got if i in named} == {(i, licenses.NOTICES[i][0]) for i in named}
    assert {i for i, _ in got} - set(named) <= {i for i in range(len(texts)) if "rights" in texts[i] or "copyright" in texts[i]}
    assert licenses.find_licenses(docs.limit(0), notices).count() == 0
    short = licenses.find_licenses(docs, notices.where("license = 'All rights reserved'")).collect()
    assert [(r.doc_id, r.containment, r.found) for r in short] == [(named[-1], 1.0, 30), (len(texts) - 1, 1.0, 30)]


def test_line_dedup(spark):
    passage = "\n".join(prose(i, 20) for i in range(90, 93))
    own = [prose(i, 40) for i in range(8)]
    rows = [
        (1, f"{own[0]}\n{passage}\n{own[1]}", 1),
        (2, f"{own[2]}\n\n{passage}\n{own[3]}", 1),
        (3, f"{passage}\n{own[4]}\n{passage}", 1),
        (4, f"{own[5]}\n{prose(90, 20)}", 1),  # too short a repeat
        (5, None, 1),
        (6, "", 1),
        (6, "", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _of int")
    got = line_dedup.remove_repeats(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in got.collect() if r.doc_id != 5) == [
        (1, rows[0][1]), (2, f"{own[2]}\n\n{own[3]}"), (3, own[4]), (4, rows[3][1]), (6, ""), (6, ""),
    ]
    assert line_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_line_dedup_deletes_copies_with_long_lines(spark):
    text = "\n".join(prose(100 + i, n) for i, n in enumerate([20, 100, 20, 9, 130, 12]))
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"{prose(99, 30)}\n{text}")], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeats(docs).collect()}
    assert got == {1: text, 2: "", 3: prose(99, 30)}


def test_line_dedup_deletes_all_of_each_long_repeat(spark):
    line, other, third = prose(201, 25), prose(202, 20), prose(203, 20)
    rows = [(1, f"{prose(204, 60)}\n{line}\n{prose(205, 60)}"), (2, f"{other}\n{line}\n{third}"), (3, f"{prose(206, 60)}\n{other}\n{line}\n{third}")]
    draw = random.Random(3)
    pool = [prose(300 + i, draw.choice([3, 10, 20, 25, 30, 60, 100])) for i in range(60)]
    for i in range(4, 150):  # pieces of the pool, often the same ones
        cuts = [(a, a + draw.randint(1, 5)) for a in (draw.randrange(60) for _ in range(3))]
        rows.append((i, "\n".join(x for a, b in cuts for x in pool[a:b])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: set(r.gone) for r in line_dedup.remove_repeats(docs, removed="gone").collect()}
    assert got[3] == {1, 2, 3}

    seen = set()
    for i, text in rows:
        lines = text.split("\n")
        long, short = set(), set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                passage = tuple(lines[a:b])
                n = len(" ".join(passage).split())
                if passage in seen:
                    long |= set(range(a, b)) if n >= 50 else set()
                    short |= set(range(a, b)) if n >= 25 else set()
                seen.add(passage)
        assert long <= got[i] <= short
