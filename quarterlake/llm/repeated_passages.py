"""Remove passages that occurred before, by prefix doubling over suffix positions.

Positions are ranked by what follows them: first by one byte, then by pairs of
ranks at offsets 1, 2, 4 and so on. Within a text these ranks are numbers
computed in memory. Between texts Spark brings equal ranks together and drops a
position as soon as its rank is unique, in two steps that reach ever further:

1. Of all positions, only anchors are compared by their first ``SHORT`` bytes. A
   string of ``LENGTH`` bytes has its anchor where the rank of ``SHORT`` bytes
   is lowest, so equal strings have it at the same place, and about 4 positions
   in 100 are anchors.
2. Anchors found again are ranked by the whole stretch of strings that share
   them. An equal stretch earlier settles all its strings at once. Where stretches
   differ, at the ends of a repeated passage, each string in them is ranked by its
   full ``LENGTH`` bytes.

Every task first settles what repeats among its own texts, so a passage that a
third of all documents share is one row for each task in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.llm.shingles import mixed
from quarterlake.llm.storage import stored

LENGTH, SHORT = 100, 48  # a longer SHORT gives more anchors, but fewer strings to look at one by one
SPAN = LENGTH - SHORT + 1  # anchors to choose from in a string
BYTES = 1 << 18  # of text ranked at once
ROWS = 1 << 20  # positions a task compares among its own
TOGETHER = 1 << 16  # rows that leave a task at once
_FIRST = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)

#: kind: 0 to be compared, 1 to be looked at string by string, 2 removed
_COLUMNS = ["rank", "stretch", "doc_id", "place", "width", "kind"]
_SCHEMA = "rank long, stretch long, doc_id long, place long, width int, kind int"


def _double(rank: np.ndarray, offset: int) -> np.ndarray:
    """Ranks of the strings that start with one of ``rank`` and go on with the one ``offset`` further."""
    x = rank[:-offset] * np.uint64(0xD6E8FEB86659FD93) + rank[offset:]
    return x ^ (x >> np.uint64(32))


def _ranks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of all positions by ``SHORT`` and by ``LENGTH`` bytes; ``data`` has at least ``LENGTH``."""
    rank, reach, short = _FIRST[data], 1, None
    while 2 * reach <= LENGTH:
        if reach < SHORT <= 2 * reach:
            short = _double(rank, SHORT - reach)
        rank, reach = _double(rank, reach), 2 * reach
    return short, mixed(_double(rank, LENGTH - reach))


def _anchors(short: np.ndarray) -> np.ndarray:
    """For each string of ``LENGTH`` bytes, where its lowest rank lies, the first of equals."""
    low, at, reach = (short >> np.uint64(32)).astype(np.uint32), np.arange(len(short), dtype=np.int32), 1
    while reach < SPAN:
        step = min(reach, SPAN - reach)
        later = low[step:] < low[:-step]
        at = np.where(later, at[step:], at[:-step])
        low = np.minimum(low[step:], low[:-step])
        reach += step
    return at


def _merged(doc: np.ndarray, place: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of removed strings with those that touch made one."""
    order = np.lexsort((place, doc))
    doc, place, width = doc[order], place[order], width[order]
    if not len(doc):
        return doc, place, width
    text = place >> 40
    number = np.cumsum(np.append(True, (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]))) << 40
    at = number + (place - (text << 40))  # in ascending order over all texts
    reach = np.maximum.accumulate(at + width)
    first = np.flatnonzero(np.append(True, at[1:] > reach[:-1] + LENGTH))
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], place[first], reach[last] - at[first]


def _settled(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Compare positions of one task: of equal stretches only the first goes on, the others are removed.

    Empties ``held`` and sorts column by column, so that the positions are in memory about twice at most.
    """
    columns: list = list(zip(*held))
    held.clear()
    for k in range(len(columns)):
        columns[k] = np.concatenate(columns[k])
    order = np.lexsort([columns[k] for k in (3, 2, 1, 0)])
    for k in range(len(columns)):
        columns[k] = columns[k][order]
    rank, stretch, doc, place, width = columns
    columns.clear()
    new_rank = np.append(True, rank[1:] != rank[:-1])
    new = new_rank | np.append(True, stretch[1:] != stretch[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    removed = (doc != doc[first]) | (place != place[first])  # not if a row is there twice
    several = np.add.reduceat(new.astype(int), np.flatnonzero(new_rank))[np.cumsum(new_rank) - 1] > 1
    # Where stretches differ, one row tells the other tasks so; the rest meet only equal stretches.
    alone = mixed(rank.view(np.uint64) ^ mixed(stretch.view(np.uint64))).view(np.int64)
    rank = np.where(several & ~new_rank, alone, rank)
    gone = _merged(doc[removed], place[removed], width[removed])
    spread = mixed(gone[0].astype(np.uint64) + gone[1].astype(np.uint64)).view(np.int64)
    new = np.flatnonzero(new)
    new = new[np.argsort(order[new])]  # in the order of the texts, which takes less room in a shuffle
    kept = [rank, stretch, doc, place, width.astype(np.int32), several.astype(np.int32)]
    del order, first, removed, rank, stretch, doc, place, width, several
    gone = [spread, spread, *gone[:2], gone[2].astype(np.int32), np.full(len(spread), 2, np.int32)]
    for k in range(len(kept)):
        kept[k] = np.concatenate([kept[k][new], gone[k]])
    batch = pa.RecordBatch.from_arrays([pa.array(x) for x in kept], names=_COLUMNS)
    for at in range(0, len(batch), TOGETHER):
        yield batch.slice(at, TOGETHER)


def _collected(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(part[0])
        if rows >= ROWS:
            yield from _settled(held)
            rows = 0
    if rows:
        yield from _settled(held)


def _values(column: pa.Array) -> Iterator:
    """The values of a column one by one, so that a batch's texts are not all copied at once."""
    return (x.as_py() for x in column)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Rows of some texts at a time, with their bytes in a row and where each starts."""
    held, size = [], 0
    for batch in batches:
        for row in zip(*map(_values, batch.columns)):
            if len(row[2]) >= LENGTH:
                held.append(row)
                size += len(row[2])
                if size >= BYTES:
                    yield held, np.frombuffer(b"".join(r[2] for r in held), np.uint8), \
                        np.cumsum([0, *(len(r[2]) for r in held)])
                    held, size = [], 0
    if held:
        yield held, np.frombuffer(b"".join(r[2] for r in held), np.uint8), np.cumsum([0, *(len(r[2]) for r in held)])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Step 1: anchors of all texts, each with the strings that have it."""
    def parts():
        for rows, data, starts in _texts(batches):
            short, full = _ranks(data)
            at = _anchors(short)
            text = np.repeat(np.arange(len(rows)), np.diff(starts))[:len(at)]
            inside = np.arange(len(at)) + LENGTH <= starts[text + 1]
            new = np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])) & inside
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at)) - 1
            last = np.minimum(last, starts[text[first] + 1] - LENGTH)
            stretch = mixed(full[first] + mixed(full[last] + (last - first).astype(np.uint64)))
            owner = text[first]
            yield (short[at[first]].view(np.int64), stretch.view(np.int64), np.array([r[0] for r in rows])[owner],
                   np.array([r[1] for r in rows])[owner] + first - starts[owner], (last - first).astype(np.int64))

    return _collected(parts())


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Step 2: every string of the stretches listed beside a text."""
    def parts():
        for rows, data, starts in _texts(batches):
            full = _ranks(data)[1]
            for row, start in zip(rows, starts.tolist()):
                spans = np.array([(p - row[1], w) for p, w in zip(row[3], row[4])], np.int64)
                marks = np.zeros(len(row[2]) + 1, np.int64)
                np.add.at(marks, spans[:, 0], 1)
                np.add.at(marks, spans[:, 0] + spans[:, 1] + 1, -1)
                at = np.flatnonzero(np.cumsum(marks))
                rank = full[start + at]
                yield (rank.view(np.int64), np.zeros(len(at), np.int64), np.full(len(at), row[0]),
                       row[1] + at, np.zeros(len(at), np.int64))

    return _collected(parts())


def _compared(rows: DataFrame) -> DataFrame:
    """What the tasks left open, settled between them: ``kind`` 1 or 2 for the rows that matter further."""
    same_rank, same = Window.partitionBy("rank"), Window.partitionBy("rank", "stretch")
    unsettled = F.col("kind") < 2
    stretch = F.when(unsettled, F.col("stretch"))
    first = F.min(F.when(unsettled, F.struct("doc_id", "place"))).over(same)
    differ = (F.min(stretch).over(same_rank) != F.max(stretch).over(same_rank)) \
        | F.max(F.col("kind") == 1).over(same_rank)
    kind = F.when(~unsettled | (F.struct("doc_id", "place") != first), 2).when(differ, 1).otherwise(0)
    return rows.withColumn("settled", kind).where("settled > 0") \
        .select("doc_id", "place", "width", F.col("settled").alias("kind"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes of its removed strings."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for at in range(0, len(batch), 500):
            some = batch.slice(at, 500)
            kept, removed = [], []
            for tag, text, places, widths in zip(*(some.column(k).to_pylist() for k in (1, 2, 3, 4))):
                spans: list[list[int]] = []
                for place, width in sorted(zip(places or (), widths or ())):
                    start, end = place - tag, place - tag + width + LENGTH
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                edges = [0, *(x for s in spans for x in s), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if spans else text)
                removed.append([{"start": a, "end": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [some.column(0), pa.array([len(t) for t in some.column(2).to_pylist()], pa.int64()),
                 pa.array(kept, pa.binary()), pa.array(removed, span), *some.columns[5:]],
                names=["doc_id", "n_bytes", "kept", "removed", *some.schema.names[5:]])


def remove_repeated_passages(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove from ``docs(doc_id, text)`` each byte of a 100-byte string that also starts earlier.

    Earlier is in a document of a smaller id, or before in the same one; texts
    are UTF-8 bytes, strings lie within one text, may overlap and are judged on the texts as
    given. Returns ``doc_id``, ``n_bytes`` before, the ``kept`` bytes, the
    ``removed`` stretches (start and end in bytes) and the columns ``keep``.

    A null text is empty; a text under 100 bytes is kept whole. Rows that share
    an id are compared in a fixed order, equal rows do not remove each other,
    and a row without id is kept whole and removes nothing elsewhere.
    """
    binary = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # A text's places start at a number of its own, which tells rows of the same id apart.
    tag = F.shiftleft(F.crc32(binary).cast("long") % (1 << 20), 40)
    texts = docs.select(F.col("doc_id").cast("long"), tag.alias("tag"), binary.alias("text"), *keep)
    named = texts.where("doc_id is not null").select("doc_id", "tag", "text")
    by_text = ["doc_id", F.shiftleft(F.shiftright("place", 40), 40).alias("tag")]

    def listed(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*by_text).agg(F.collect_list("place").alias("places"), F.collect_list("width").alias("widths"))

    one = stored(_compared(named.mapInArrow(_stretches, _SCHEMA)))
    two = stored(_compared(named.join(listed(one.where("kind = 1")), ["doc_id", "tag"]).mapInArrow(_strings, _SCHEMA)))
    gone = listed(one.union(two).where("kind = 2"))
    kinds = dict(docs.dtypes)
    return texts.join(gone, ["doc_id", "tag"], "left").select("doc_id", "tag", "text", "places", "widths", *keep) \
        .mapInArrow(_cut, ", ".join(["doc_id long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>",
                                     *(f"`{c}` {kinds[c]}" for c in keep)]))
