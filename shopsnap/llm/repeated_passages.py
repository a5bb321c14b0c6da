"""Cutting passages that repeat anywhere in a collection of texts, byte for byte.

Every string of 200 bytes that starts in two places counts as repeated, and all bytes under one go. The
places where a string may start are sorted as suffixes by bucket-pointer refinement. A place's first bucket
is the identifier of the 136 bytes from there on; two such identifiers, the second 64 bytes later,
tell apart strings of 200 bytes. Identifiers are hashes, so every task names a bucket alike.

Refinement starts with few places. Each string of 200 bytes is filed under the smallest of its 65 identifiers, and
strings that follow one another often share it: they form a stretch. Stretches are sorted by that bucket,
then by the identifiers around it. Those alone in a bucket are done, and so are those that match another one
over their full length. Only the strings of the others, at the ends of repeats, are sorted one by one.

Null and empty texts have nothing to cut. Copies of a text are cut whole if they are long enough. Rows with
equal key and text count as copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.llm.frames import quoted, stored
from shopsnap.llm.words import mix, powers, slices

LENGTH = 200
#: Bytes that name a first bucket; the rest of LENGTH is reached from the identifier that many bytes later.
BUCKET = 136
LATER = LENGTH - BUCKET
_PLACE = np.uint64((1 << 28) - 1)
_BYTE = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)


def bucket_ids(data: np.ndarray) -> np.ndarray:
    """The identifier of the bytes that begin at each place."""
    count = len(data) - BUCKET + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[BUCKET:] - sums[:count]) * down[:count])


def refine(ids: np.ndarray, start: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The identifier of a longer string: its first bucket, and the bucket of a later place."""
    return mix(ids[start] + mix(ids[start + later] ^ later.astype(np.uint64)))


def stretches(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place and size of each stretch of strings in a slice of texts, and its smallest identifier."""
    places = len(ids) - LATER
    if places <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = (ids & ~_PLACE) | np.arange(len(ids), dtype=np.uint64)
    width = 1
    while 2 * width <= LATER + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = LATER + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    at = (least & _PLACE).astype(np.int64)
    inside = np.zeros(places + 1, np.int8)  # strings may not run over the end of their text
    for a, b in zip(offsets[:-1], offsets[1:] - LENGTH + 1):
        if b > a:
            inside[a] += 1
            inside[b] -= 1
    inside = np.cumsum(inside[:places], dtype=np.int8) > 0
    new = np.ones(places, bool)
    new[1:] = (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])
    new[offsets[(offsets < places)]] = True
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, places))
    first, size = first[inside[first]], size[inside[first]]
    return first, size, ids[at[first]]


def _text_slices(batches, columns: int) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray]]:
    for batch in batches:
        for row, data, offsets in slices(batch.column(columns)):
            yield [batch.column(k).slice(row, len(offsets) - 1) for k in range(columns)], data, offsets


def _file_stretches(batches):
    """One row per stretch: bucket, identifier of its full length, text, place and size."""
    for (keys,), data, offsets in _text_slices(batches, 1):
        ids = bucket_ids(data)
        first, size, bucket = stretches(ids, offsets)
        text = np.searchsorted(offsets, first, "right") - 1
        arrays = (
            bucket.view(np.int64), refine(ids, first, size - 1 + LATER).view(np.int64),
            keys.to_numpy()[text], ((first - offsets[text]) << 8) + size,
        )
        yield pa.RecordBatch.from_arrays([*map(pa.array, arrays)], names=["bucket", "full", "text", "place"])


def _sort_out(batches):
    """Decide stretches by their neighbours in sorted order.

    ``kind`` is 0 for a stretch that repeats in full, 1 for one whose strings must be sorted, and 2 for one that
    repeats in full and stands in for its likes among the sorted strings. Both ends of a batch count as open.
    """
    for batch in batches:
        bucket, full = (batch.column(k).to_numpy() for k in ("bucket", "full"))
        same = np.zeros(len(bucket) + 1, bool)
        near = np.ones(len(bucket) + 1, bool)
        near[1:-1] = bucket[1:] == bucket[:-1]
        same[1:-1] = near[1:-1] & (full[1:] == full[:-1])
        copies = same[1:] | same[:-1]
        group = np.cumsum(~near[:-1])
        # A bucket holds other strings too if its first and last differ, or if it may go on elsewhere.
        start = np.flatnonzero(np.concatenate(([True], ~near[1:-1])))
        end = np.append(start[1:], len(bucket)) - 1
        mixed = full[start] != full[end]
        mixed[0] = mixed[-1] = True
        mixed = mixed[group - group[0]]
        kind = np.where(copies, np.where(mixed & ~same[:-1], 2, 0), 1)
        kept = copies | mixed
        yield pa.RecordBatch.from_arrays(
            [batch.column("text").filter(pa.array(kept)), batch.column("place").filter(pa.array(kept)), pa.array(kind[kept].astype(np.int8))],
            names=["text", "place", "kind"],
        )


def _runs(offsets: np.ndarray, lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, and the place in the slice where the text of each begins."""
    sizes = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(offsets[:-1], sizes)


def _file_strings(batches):
    """One row per string of the open stretches, with its refined identifier.

    Strings that occur twice in a slice are known to repeat: one of them is enough to tell the others.
    """
    for (keys, open_), data, offsets in _text_slices(batches, 2):
        values, begin = _runs(offsets, open_)
        if not len(values):
            continue
        ids, size, place = bucket_ids(data), values & 255, begin + (values >> 9)
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        place, stands = np.repeat(place, size) + step, np.repeat((values >> 8) & 1, size)
        string = refine(ids, place, np.full(len(place), LATER))
        text = np.searchsorted(offsets, place, "right") - 1
        order = np.lexsort((stands, string))
        string, place, text, stands = string[order], place[order], text[order], stands[order]
        twice = np.zeros(len(string) + 1, bool)
        twice[1:-1] = string[1:] == string[:-1]
        known = twice[1:] | twice[:-1]
        send = ~twice[:-1]  # the others are known to repeat, and need not meet the rest
        arrays = (
            np.where(send, string.view(np.int64), mix(place.astype(np.uint64)).view(np.int64)),
            keys.to_numpy()[text], np.where(stands > 0, -1, place - offsets[text]), known, send,
        )
        kept = send | (stands == 0)
        names = ["string", "text", "place", "known", "sent"]
        yield pa.RecordBatch.from_arrays([pa.array(a[kept]) for a in arrays], names=names)


def _match_strings(batches):
    """The places whose string is known to repeat or has an equal neighbour in sorted order."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        string, sent, known, place = (table[c].to_numpy() for c in ("string", "sent", "known", "place"))
        same = np.zeros(len(string) + 1, bool)
        same[1:-1] = (string[1:] == string[:-1]) & sent[1:] & sent[:-1]
        found = known | same[1:] | same[:-1]
        found[-1] = False  # it waits for the next batch
        found &= place >= 0
        yield pa.RecordBatch.from_arrays([pa.array(table[c].to_numpy()[found]) for c in ("text", "place")], names=["text", "place"])
        held = table.slice(len(table) - 1)
        if same[-2]:
            held = held.set_column(held.schema.get_field_index("known"), "known", pa.array([True]))
    if held is not None and held["known"][0].as_py() and held["place"][0].as_py() >= 0:
        yield pa.RecordBatch.from_arrays([held[c].combine_chunks() for c in ("text", "place")], names=["text", "place"])


def _covered(data, offsets, whole: pa.Array, single: pa.Array) -> np.ndarray:
    change = np.zeros(len(data) + 1, np.int32)
    values, begin = _runs(offsets, whole)
    first = begin + (values >> 8)
    np.add.at(change, first, 1)
    np.add.at(change, first + (values & 255) - 1 + LENGTH, -1)
    values, begin = _runs(offsets, single)
    np.add.at(change, begin + values, 1)
    np.add.at(change, begin + values + LENGTH, -1)
    return np.cumsum(change[:-1]) > 0


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``__whole`` and ``__single``: where repeated strings begin in its text."""
    name: Column = F.xxhash64(quoted(key), quoted(text)).alias("__name")
    texts = docs.select(name, F.col(quoted(text)).alias("body"))
    filed = texts.mapInArrow(_file_stretches, "bucket bigint, full bigint, text bigint, place bigint")
    ordered = filed.repartitionByRange("bucket", "full", "text").sortWithinPartitions("bucket", "full")
    sorted_out = ordered.mapInArrow(_sort_out, "text bigint, place bigint, kind tinyint")
    size, at, kind = F.col("place").bitwiseAND(255), F.shiftright("place", 8), F.col("kind")
    packed = F.shiftleft(at, 9) + F.when(kind == 2, 256).otherwise(0) + size
    by_text = stored(
        sorted_out.groupBy(F.col("text").alias("__name")).agg(
            F.collect_list(F.when(kind != 1, F.col("place"))).alias("__whole"),
            F.collect_list(F.when(kind != 0, packed)).alias("open"),
        ),
        "repeated-stretches",
    )
    opened = texts.join(by_text.where(F.size("open") > 0).select("__name", "open"), "__name")
    strings = opened.select("__name", "open", "body").mapInArrow(
        _file_strings, "string bigint, text bigint, place bigint, known boolean, sent boolean"
    )
    matched = strings.repartition("string").sortWithinPartitions("string").mapInArrow(_match_strings, "text bigint, place bigint")
    single = matched.groupBy(F.col("text").alias("__name")).agg(F.collect_list("place").alias("__single"))
    places = by_text.select("__name", "__whole").join(single, "__name", "left")
    return docs.withColumn("__name", name).join(places, "__name", "left").drop("__name")


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``key`` of all rows with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that remain."""
    found = find_repeats(docs.select(quoted(key), quoted(text)), key, text)
    source = found.select(quoted(key), "__whole", "__single", quoted(text))
    fields = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    schema = source.select(quoted(key)).schema.simpleString()[7:-1] + ", " + fields

    def run(batches):
        for (keys, whole, single), data, offsets in _text_slices(batches, 3):
            cut = _covered(data, offsets, whole, single)
            edge = cut & ~np.concatenate(([False], cut[:-1]))
            edge[offsets[:-1][offsets[:-1] < len(data)]] |= cut[offsets[:-1][offsets[:-1] < len(data)]]
            gone, spans = (np.concatenate(([0], np.cumsum(x)))[offsets] for x in (cut, edge))
            left = (offsets - gone).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(left), pa.py_buffer(data[~cut])])
            yield pa.RecordBatch.from_arrays(
                [keys, *(pa.array(np.diff(x).astype(np.int64)) for x in (offsets, gone, spans)), kept],
                names=[key, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return source.mapInArrow(run, schema)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes and runs of them are repeats, and a digest of what remains."""
    cut = cut_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
