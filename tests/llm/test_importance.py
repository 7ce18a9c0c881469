"""Features, weights and the draw against direct computation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

from rowtap.llm.importance import draw, weigh


def features(text: str | None) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def test_draw_equals_direct_computation(spark):
    pick = random.Random(2)
    vocabulary = ["the", "Über", "x1", "a" * 70, "b" * 500, "É", "日本", "of", "\x85", "on-the", "it's", "\x00z"]
    texts = [None, "", " .,\n", "One", "one two", "long" * 30_000, "a b " * 30_000]
    texts += [pick.choice([" ", "\n", ", "]).join(pick.choices(vocabulary, k=pick.randint(0, 60))) for _ in range(400)]
    rows = [(i if i != 9 else None, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    target = ["the x1 of 日本", None, "over there"]

    found = {i: features(text) for i, text in rows}
    source, aim = [0] * 10_000, [0] * 10_000
    for counts, lists in ((source, [f for _, f in found.values()]), (aim, [features(t)[1] for t in target])):
        for bucket in (b for buckets in lists for b in buckets):
            counts[bucket] += 1
    s, t = sum(source) + 10_000, sum(aim) + 10_000
    want = {}
    for i, (n, buckets) in found.items():
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * s / ((source[b] + 1) * t))) for b in buckets)
        chance = (int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        want[i] = [n, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
    fit = sorted((-row[3], i or -1, i) for i, row in want.items() if row[0] >= 20)
    for place, (*_, i) in enumerate(fit[: 10 * len(fit) // 100], 1):
        want[i][4] = place

    got = draw(weigh(docs, spark.createDataFrame([(t,) for t in target], "text string")), percent=10)
    assert {r[0]: list(r)[1:] for r in got.collect()} == want
    assert draw(weigh(docs.limit(0), docs)).count() == 0
    assert {r.weight for r in weigh(docs, docs.limit(0)).where("n_features = 0").collect()} == {0}


def test_repeated_rows_are_drawn_each(spark):
    docs = spark.createDataFrame([(1, "a " * 20)] * 40, "doc_id bigint, text string")
    ranks = [r["rank"] for r in draw(weigh(docs, docs)).collect()]
    assert sorted(r for r in ranks if r) == [1, 2] and len(ranks) == 40
