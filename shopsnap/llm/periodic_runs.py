"""Finding stretches of words that repeat in a rhythm, and cutting them down to one turn.

A run is a stretch of words in which each equals the one a period before it, for four periods or more, and
which no neighbouring word continues. Loops of generated text, menus and tables of dots look like that.

Each word looks back to its nearest earlier occurrence; how far that is, is its lag. While the next words
have the same lag, the match on that diagonal grows, and a diagonal that ends long enough is a run. Frequent
words have many earlier occurrences, so an occurrence only counts if the words after it agree as well:
one word for lag 1, two for lag 2, four for lags up to 4, and so on. In a run, the nearest earlier
occurrence of at least a period of words lies exactly one period back, so nothing is missed, and words
whose surroundings never return drop out early.

Words are separated by spaces and tabs to carriage returns, and compare exactly. Null and empty texts have no
runs. Repeated rows are treated alike, each on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsnap.llm.frames import map_texts
from shopsnap.llm.words import IS_SPACE, slices, word_bounds

#: Words and periods that a run has at least.
LEAST_WORDS, LEAST_TURNS = 6, 4


def find_runs(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in some joined texts, in order of start and period.

    Equal words have equal ``names``. ``first`` holds the number of words before each text, with the end.
    """
    sizes = np.diff(first)
    longest = int(sizes.max(initial=0))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at, names = np.arange(len(names)), names + owner * (int(names.max(initial=0)) + 1)
    found, alike = [np.zeros((3, 0), np.int64)], 1
    while len(at) and LEAST_TURNS * (alike // 2 + 1) <= longest:
        order = np.argsort(names, kind="stable")
        at, names = at[order], names[order]
        again = names[1:] == names[:-1]
        lag = np.diff(at)
        near = again & (lag <= alike) & (lag > alike // 2)
        here, lag = at[1:][near], lag[near]
        order = np.argsort(here)
        here, lag = here[order], lag[order]
        ended = np.append((np.diff(here) != 1) | (np.diff(lag) != 0), True)[: len(here)]
        last = np.flatnonzero(ended)
        begin = np.append(0, last[:-1] + 1)[: len(last)]
        period = lag[last]
        start = here[begin] - period
        length = here[last] + alike - start
        long = length >= np.maximum(LEAST_WORDS, LEAST_TURNS * period)
        found.append(np.stack([start, length, period])[:, long])
        # Twice as many words can only agree where both halves occur more than once.
        repeated = np.append(again, False)
        repeated[1:] |= again
        name = np.full(first[-1] + alike, -1)
        name[at[repeated]] = np.append(0, np.cumsum(~again))[repeated]
        at = np.sort(at[repeated])
        at = at[name[at + alike] >= 0]
        names = name[at] * len(name) + name[at + alike]
        alike *= 2
    start, length, period = np.concatenate(found, 1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _runs_and_rest(texts: pa.Array) -> Sequence[pa.Array]:
    """The runs of each text, and the text without repeated turns."""
    ((_, data, offsets),) = slices(texts)
    starts, ends, first = word_bounds(data, offsets)
    cuts = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    letters = data[~IS_SPACE[data]]
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(letters)])
    names = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    start, length, period = find_runs(names, first)
    # Words that some run holds after its first turn.
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, start + period, 1)
    np.add.at(covered, start + length, -1)
    kept = np.cumsum(covered)[:-1] == 0
    left = np.append(0, np.cumsum(kept))[first]
    rest = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
    owner = np.searchsorted(first, start, "right") - 1
    runs = pa.StructArray.from_arrays(
        [*map(pa.array, (start - first[owner], length, period))], names=["start", "length", "period"]
    )
    counts = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts))))
    return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), runs), rest


def collapse_runs(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns, ``runs`` (start in words, length and period), and the ``collapsed`` text.

    ``collapsed`` has the words outside of runs and the first turn of each run, joined by single spaces.
    """
    outputs = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return map_texts(docs, outputs, _runs_and_rest, keep, text)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the one with most turns, and digests of all runs and of the rest."""
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    most = F.aggregate("runs", none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
