"""Find stretches of text that repeat a few words over and over, and collapse them.

A run is a longest stretch of words in which every word equals the one ``period``
words before it, for the smallest such period. Runs show as diagonals: the earlier
occurrences of a word open a lag each, a lag stays active while the words keep equal
those that far back, and when it ends after enough words it is a run.

Few words need to look for earlier occurrences. A run repeats its period several
times, so it holds a word whose place is a multiple of a power of two above the
period; only from there are occurrences less than that power away looked up, and
the lag's first match is found by going back. A lag that is a multiple of an active
one, within its run, shows nothing new. So even one word repeated through a whole
text takes little more than one comparison a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rowtap.llm.common import free_name, quoted, slices
from rowtap.shipping import ship_package

# A run has this many words at least, and holds its period this often.
LEAST = 6
REPEATS = 4
# Bytes of text worked on at a time; a longer text is taken by itself.
SLICE_BYTES = 4_000_000
RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])


def runs_of(words: list[int], before: list[int], asking: list[int]) -> list[tuple[int, int, int]]:
    """The runs of one text as ``(start, length, period)``, in order.

    ``before`` gives each word's last occurrence before it, -1 for none; ``asking`` the
    places, in order, whose occurrences less than their lowest bit away may open a lag.
    """
    runs = []
    active: dict[int, int] = {}  # lag: the first place that equals the word so far back
    places = iter(asking)
    ask = i = next(places, len(words))
    while i < len(words):
        word = words[i]
        for lag in [lag for lag in active if words[i - lag] != word]:
            _end(runs, lag, active.pop(lag), i)
        if i == ask:
            at = before[i]
            while at >= 0 and i - at < i & -i:
                lag = i - at
                for a, first in active.items():
                    if lag % a == 0 and first - a <= at:
                        break
                else:
                    first = i
                    while first > lag and words[first - 1] == words[first - 1 - lag]:
                        first -= 1
                    active[lag] = first
                at = before[at]
            ask = next(places, len(words))
        i = i + 1 if active else ask
    for lag, first in active.items():
        _end(runs, lag, first, len(words))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _end(runs: list[tuple[int, int, int]], lag: int, first: int, end: int) -> None:
    length = end - first + lag
    if length >= max(LEAST, REPEATS * lag):
        runs.append((first - lag, length, lag))


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without those that a run repeats."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy() - split.offsets[0].as_py()]
    words = words.filter(pa.array(real))
    ids = words.dictionary_encode()
    ids = (ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids).indices.to_numpy().astype(np.int64)

    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    key = text * (ids.max(initial=0) + 1) + ids
    order = np.argsort(key, kind="stable")
    before = np.full(len(ids), -1)
    same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    before[order[same + 1]] = order[same]
    place = np.arange(len(ids)) - bounds[text]
    asking = np.flatnonzero((before >= 0) & (np.arange(len(ids)) - before < (place & -place)))

    kept, runs, cuts = np.ones(len(ids), bool), [], [0]
    asked = np.searchsorted(asking, bounds)
    for a, b, p, q in zip(bounds, bounds[1:], asked, asked[1:]):
        if p < q:
            earlier = np.where(before[a:b] >= 0, before[a:b] - a, -1)
            for start, length, period in runs_of(ids[a:b].tolist(), earlier.tolist(), (asking[p:q] - a).tolist()):
                runs.append((start, length, period))
                kept[a + start + period : a + start + length] = False
        cuts.append(len(runs))
    columns = [pa.array(c, pa.int64()) for c in np.array(runs, np.int64).reshape(-1, 3).T]
    found = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(columns, RUN.names))
    left = np.concatenate([[0], np.cumsum(kept)])[bounds]
    rest = pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept)))
    return found, pc.binary_join(rest, " ")


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of column ``text``, and the text without their repetitions.

    ``runs`` lists ``start`` (the number of the run's first word, from 0), ``length`` and
    ``period``, all in words, by start, then period. ``collapsed`` keeps each run's first
    period and all words outside runs, joined by single spaces. Words are what white
    space separates, compared exactly. NULL and empty texts have no runs and an empty
    ``collapsed``. Rows stay as they are, repeated ones too; columns with the new
    columns' names are replaced.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in (runs.lower(), collapsed.lower())]
    source = free_name(kept, "source")
    inputs = docs.select(*[quoted(c) for c in kept], quoted(text).alias(source))
    added = [T.StructField(runs, T.ArrayType(RUN)), T.StructField(collapsed, T.StringType())]
    schema = T.StructType([*inputs.schema.fields[:-1], *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *_collapse(batch.columns[-1])], names=schema.names)

    return inputs.mapInArrow(run, schema)
