"""Find documents with the same text, also among those that came earlier.

A stream reads the documents' files and writes a digest of each text. A second stream
keeps one entry per digest as state: how many documents have it, and the id and the
place (file and row) of the one that stays. The state lies on disk and never expires,
and both streams remember what they have read, so a later call with the same state
folder reads new files only and still knows every earlier document.

Equal digests are hits, not proof. The texts of all hits, and only those, are read
again from their places and compared in full. If different texts should ever share a
digest, they are grouped by their texts instead.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtap.llm.common import stored
from rowtap.storage import new_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
# State on disk, which takes no more space there than it needs.
ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Bits that mark the places of hits, 8 MB in all, in rows of 32,768.
MARKS = 1 << 26
ROW_BITS = 15


def without_white_space(text: Column) -> Column:
    """``text`` without spaces, tabs, line feeds and the like; empty for NULL."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def sha256(text: Column) -> Column:
    """The 32 bytes of a text's SHA-256."""
    return F.unhex(F.sha2(text, 256))


def _group() -> tuple[Column, Column]:
    """What is known of equal texts: the longest stays, then the smallest id, then what lies first; and their number."""
    return F.min(F.struct(F.negative("length").alias("shortness"), "doc_id", "file", "row")).alias("stays"), F.count(F.lit(1)).alias("n")


def _located(docs: DataFrame) -> DataFrame:
    """Ids, lengths and plain texts of the documents, and where each lies."""
    place = docs.metadataColumn("_metadata")
    return docs.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).alias("length"),
        without_white_space(F.col("text")).alias("plain"),
        place["file_path"].alias("file"),
        place["row_index"].alias("row"),
    )


def _read_new(spark: SparkSession, path: str, state: str, digest: Callable[[Column], Column], batch_bytes: int) -> DataFrame:
    """Bring the digests and their groups up to date with the files at ``path``."""
    folder, _, name = path.rstrip("/").rpartition("/")
    # A stream takes a single file only from a pattern.
    files = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", batch_bytes)
    source = files.parquet(f"{folder}/{{{name}}}")
    prints = _located(source).withColumn("digest", digest(F.col("plain"))).drop("plain")
    out = prints.writeStream.format("parquet").option("checkpointLocation", f"{state}/read").trigger(availableNow=True)
    out.start(f"{state}/prints").awaitTermination()

    groups = spark.readStream.schema(prints.schema).parquet(f"{state}/prints").groupBy("digest").agg(*_group())
    before = {name: spark.conf.get(name, None) for name in ON_DISK}
    for name, value in ON_DISK.items():
        spark.conf.set(name, value)
    try:
        update = groups.writeStream.outputMode("update").option("checkpointLocation", f"{state}/known").trigger(availableNow=True)
        # A batch that runs again adds the same rows, which changes nothing.
        running = update.foreachBatch(lambda changed, _: changed.write.mode("append").parquet(f"{state}/groups")).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    running.awaitTermination()
    return spark.read.schema(prints.schema).parquet(f"{state}/prints")


def _hit_texts(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """The rows of ``texts`` at the places of ``hits``, and a few others when there are very many.

    The places are marked in a map of fixed size, so no text has to move to be found.
    """
    mark = F.pmod(F.xxhash64("file", "row"), F.lit(MARKS))
    row_of, bit = F.shiftright(mark, ROW_BITS).alias("marks"), mark.bitwiseAND((1 << ROW_BITS) - 1)
    marked = hits.select(row_of, bit.alias("bit")).groupBy("marks").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    found = texts.select("*", row_of, bit.alias("bit")).join(F.broadcast(marked), "marks")
    return found.where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).drop("marks", "bit", "bits")


def group_copies(
    spark: SparkSession,
    path: str,
    state: str | None = None,
    digest: Callable[[Column], Column] = sha256,
    batch_bytes: int = 1 << 40,
) -> DataFrame:
    """Every document of the Parquet table at ``path`` with the group of equal texts that it belongs to.

    Returns ``doc_id, digest, n, stays, kept``: the digest of the text without white space,
    how many documents have that text, the one that stays (``stays.doc_id``), and whether
    it is this one. Texts are equal if they differ in white space at most; NULL counts as
    empty. The longest original text stays, then the smallest id, NULL before all others.
    Rows repeated with the same id are copies of each other, and one of them stays. The
    table needs ``doc_id`` and ``text``; other columns don't matter.

    ``state`` is a folder on shared storage that keeps what is known between calls; without
    it every call starts anew. Files added to the table since then are read, and earlier
    documents keep their places. ``batch_bytes`` bounds what is read at a time.
    """
    state = state or new_dir(spark, "known-texts")
    prints = _read_new(spark, path, state, digest, batch_bytes)
    latest = F.max_by("stays", "n").alias("stays"), F.max("n").alias("n")
    groups = spark.read.parquet(f"{state}/groups").groupBy("digest").agg(*latest)
    members = stored(prints.join(groups, "digest"), "equal-digests")

    texts = _located(spark.read.parquet(path))
    different = _hit_texts(texts, members.where("n > 1")).groupBy("plain").agg(F.count(F.lit(1)).alias("n"))
    shared = stored(different.groupBy(digest(F.col("plain")).alias("digest")).count().where("count > 1"), "shared-digests")
    if not shared.isEmpty():
        apart = texts.withColumn("digest", digest(F.col("plain"))).join(shared.select("digest"), "digest", "left_semi")
        apart = apart.join(apart.groupBy("plain").agg(*_group()), "plain").select(members.columns)
        members = members.join(shared, "digest", "left_anti").unionByName(apart)
    kept = (F.col("file") == F.col("stays.file")) & (F.col("row") == F.col("stays.row"))
    return members.select("doc_id", "digest", "n", "stays", kept.alias("kept"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return group_copies(spark, f"{base_dir}/documents.parquet").select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
