"""Runs of repeated words against brute force, on words drawn for the test."""

from __future__ import annotations

import random

from rowtap.llm.periodic_runs import collapse_runs


def runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every longest stretch with a period, whose period is the smallest it has."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = period
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            start, length = first - period, i - first + period
            part = words[start : start + length]
            if length >= max(6, 4 * period) and not any(part[d:] == part[:-d] for d in range(1, period)):
                found.append((start, length, period))
            i = max(i, first + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force(spark):
    draw, texts = random.Random(1), [None, "", " \n\t", "a", "a " * 5, "a " * 6, "A a " * 4, "x\x0by\x0cx\ty " * 9, "é\x85 " * 30_000]
    for _ in range(600):
        words = []
        for _ in range(draw.randint(0, 5)):
            part = [draw.choice("abc"[: draw.randint(1, 3)]) for _ in range(draw.randint(1, 12))]
            words += (part * draw.randint(1, 9))[: draw.randint(1, 80)]
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i % 500, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, runs int")
    got = collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    rows = got.collect()
    assert sorted(map(repr, (r.text for r in rows))) == sorted(map(repr, texts))
    for r in rows:
        words = [w for w in (r.text or "").replace("\x0b", " ").replace("\x0c", " ").replace("\n", " ").replace("\t", " ").split(" ") if w]
        want = runs(words) if len(words) < 1000 else [(0, 30_000, 1)]
        assert [tuple(run) for run in r.runs] == want
        repeated = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert collapse_runs(docs.limit(0)).count() == 0
