"""Groups of equal texts against brute force, over several calls with the same state."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from rowtap.llm.exact_dedup import group_copies

ROWS = [
    (9, "one two", "x"), (3, "one  two", "x"), (4, "onetwo\n\t", "x"), (5, None, "x"), (6, "", None), (7, " ", "x"), (8, "other", "x"),
    (10, "other" * 20_000, "x"), (11, "oth er" * 20_000, "x"), (12, "o", None), (13, "ONE two", None),
]
LATER = [(1, "one two", "y"), (2, "one   \n two", "y"), (14, "new", "y"), (12, "o", None)]


def plain(text: str | None) -> str:
    return re.sub(r"[ \t-\r]", "", text or "")


def groups(rows: list[tuple]) -> set[tuple]:
    """``(id, the id that stays, group size, text)`` of every row."""
    same: dict[str, list] = {}
    for i, text, _ in rows:
        same.setdefault(plain(text), []).append((-len(text or ""), i))
    return {(i, min(ids)[1], len(ids), text) for text, ids in same.items() for _, i in ids}


def check(spark, path: str, rows: list[tuple], digest_of, **options) -> None:
    got = group_copies(spark, path, **options).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.stays.doc_id, r.n, bytes(r.digest)) for r in got} == {(*g[:3], digest_of(g[3])) for g in groups(rows)}
    assert sum(r.kept for r in got) == len({g[3] for g in groups(rows)})
    assert all(r.doc_id == r.stays.doc_id for r in got if r.kept)


def test_state_outlives_the_call(spark, tmp_path):
    path, state = str(tmp_path / "docs.parquet"), str(tmp_path / "state")
    sha = lambda text: hashlib.sha256(text.encode()).digest()
    spark.createDataFrame(ROWS, "doc_id bigint, text string, row string").write.parquet(path)
    check(spark, path, ROWS, sha, state=state)
    spark.createDataFrame(LATER, "doc_id bigint, text string, row string").write.mode("append").parquet(path)
    check(spark, path, ROWS + LATER, sha, state=state, batch_bytes=1)
    check(spark, path, ROWS + LATER, sha, state=state)  # nothing new


def test_texts_with_equal_digests_are_told_apart(spark, tmp_path):
    path = str(tmp_path / "docs.parquet")
    spark.createDataFrame(ROWS + LATER, "doc_id bigint, text string, row string").coalesce(1).write.parquet(path)
    first_letter = lambda text: F.to_binary(F.substring(text, 1, 1), F.lit("utf-8"))
    check(spark, path, ROWS + LATER, lambda text: text[:1].encode(), digest=first_letter)


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "docs.parquet")
    spark.createDataFrame([], "doc_id bigint, text string").coalesce(1).write.parquet(path)
    assert group_copies(spark, path).count() == 0
