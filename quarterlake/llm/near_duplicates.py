"""Groups of near-duplicate documents by MinHash with sequential Bayesian verification.

Equal shingle sets are joined first, so a text with a million copies is looked
at once. The distinct sets meet in buckets of a banded MinHash signature.
Within a bucket, signatures are compared batch by batch, and a pair is given up
as soon as the posterior probability that its similarity reaches the threshold
falls below a chosen miss probability. What survives is verified on the full
sets.

No bucket is answered with all its pairs. In a first round each set is verified
against one partner, the surviving one with most survivors of its own; this
joins groups of many near copies by one link a member. In the second round only
pairs that still lie in different groups are compared, all of them, so no link
that would join two groups is lost. Buckets over ``BLOCK`` sets are dealt out in
blocks, in the second round one for each pair of slices, so no task holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlake.llm.components import connected_components
from quarterlake.llm.shingles import mixed, shingle_sets
from quarterlake.llm.storage import stored

ROWS, BANDS = 5, 32  # a pair at similarity 0.8 meets in no bucket with probability 3e-6
BATCH = 32
BLOCK = 2048
TOGETHER = 256  # texts hashed at once

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, ROWS * BANDS, np.uint64) | np.uint64(1)


@lru_cache(maxsize=8)
def fewest_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """For each number of batches, the fewest equal bytes with which a pair stays.

    With m of n bytes equal and every similarity equally likely before, the
    probability of a match is distributed as Beta(m + 1, n - m + 1).
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    least = threshold + (1 - threshold) / 256  # other minima share a byte once in 256
    bounds = []
    for n in range(BATCH, ROWS * BANDS + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(x) + (n - m) * np.log1p(-x)
            p = np.exp(log - log.max())
            if p[x >= least].sum() >= miss * p.sum():
                break
        bounds.append(m)
    return tuple(bounds)


def _signatures(shingle: int) -> Callable:
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("bands", pa.list_(pa.int64())), ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                some = batch.slice(at, TOGETHER)
                values, sizes = shingle_sets([t or b"" for t in some.column(1).to_pylist()], shingle)
                full = sizes > 0
                starts = (np.cumsum(sizes) - sizes)[full]
                lowest = np.zeros((ROWS * BANDS, len(some)), np.uint64)
                ids = np.zeros((2, len(some)), np.uint64)
                if len(starts):
                    for k, factor in enumerate(_FACTORS):
                        lowest[k, full] = np.minimum.reduceat((values * factor) >> np.uint64(32), starts)
                    ids[0, full] = np.add.reduceat(mixed(values), starts)
                    ids[1, full] = np.add.reduceat(mixed(values + np.uint64(1)), starts)
                bands = np.zeros((BANDS, len(some)), np.uint64)
                for row in range(ROWS):
                    bands = mixed(bands + lowest[row::ROWS])
                signature = (lowest & np.uint64(255)).astype(np.uint8).T
                yield pa.RecordBatch.from_arrays([
                    some.column(0), pa.array(sizes), pa.array(ids[0].view(np.int64)), pa.array(ids[1].view(np.int64)),
                    pa.array(list(bands.T.copy().view(np.int64)), pa.list_(pa.int64())),
                    pa.array([s.tobytes() for s in signature], pa.binary())], schema=schema)

    return run


def _whole_groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Rows sorted by their first two columns, in tables of about ``least`` rows that end where a group ends."""
    held: list[pa.RecordBatch] = []
    for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, len(b), BLOCK)):
        held.append(batch)
        if sum(map(len, held)) < least:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = [table.column(k).to_numpy() for k in (0, 1)]
        last = np.flatnonzero((keys[0] != keys[0][-1]) | (keys[1] != keys[1][-1]))
        cut = int(last[-1]) + 1 if len(last) else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _surviving_pairs(table: pa.Table, bounds: tuple[int, ...], allowed: Callable | None = None):
    """Pairs of rows of the same bucket and block that no batch of their signatures rules out."""
    signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(table), -1)
    keys = [table.column(k).to_numpy() for k in (0, 1)]
    new = np.ones(len(table), bool)
    new[1:] = (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])
    starts = np.flatnonzero(new)
    ends = np.repeat(np.append(starts[1:], len(table)), np.diff(np.append(starts, len(table))))
    left, found = np.arange(len(table), dtype=np.int32), []  # in a bucket of near copies all pairs survive
    for apart in range(1, len(table)):
        left = left[left + apart < ends[left]]
        if not len(left):
            break
        a, b = left, left + apart
        if allowed is not None:
            keep = allowed(a, b)
            a, b = a[keep], b[keep]
        equal = np.zeros(len(a), np.int64)
        for k, least in enumerate(bounds):
            batch = slice(k * BATCH, (k + 1) * BATCH)
            equal += (signatures[a, batch] == signatures[b, batch]).sum(1)
            keep = equal >= least
            a, b, equal = a[keep], b[keep], equal[keep]
        if len(a):
            found.append((a, b))
    if not found:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _best_partners(bounds: tuple[int, ...]) -> Callable:
    """For each set with a surviving pair: the partner with most surviving pairs, if that has more than itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, 2 * BLOCK):
            a, b = _surviving_pairs(table, bounds)
            if not len(a):
                continue
            nodes = table.column("node").to_numpy()
            pairs = np.bincount(a, minlength=len(table)) + np.bincount(b, minlength=len(table))
            rank = np.empty(len(table), np.int32)
            rank[np.lexsort((-nodes, pairs))] = np.arange(len(table))
            best = np.full(len(table), -1, np.int32)
            np.maximum.at(best, np.where(rank[a] < rank[b], a, b), np.maximum(rank[a], rank[b]))
            of_rank = np.argsort(rank)
            rows = np.flatnonzero(pairs)
            partner = np.where(best[rows] >= 0, nodes[of_rank[best[rows]]], nodes[rows])
            weight = np.where(best[rows] >= 0, pairs[of_rank[best[rows]]], 0)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[rows]), pa.array(partner), pa.array(weight)],
                                             names=["node", "partner", "weight"])

    return run


def _common(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def _joining_links(bounds: tuple[int, ...], percent: int) -> Callable:
    """Links between sets that lie in different groups so far, verified on their full sets.

    Two sets are compared in the first of their common buckets only, and no
    further once their groups are found to be one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, 4 * BLOCK):
            group, home = table.column("component").to_numpy(), table.column("home").to_numpy(zero_copy_only=False)
            band, bands = table.column("band").to_numpy(), np.array(table.column("bands").to_pylist(), np.int64)
            guest = table.column("guest").to_numpy(zero_copy_only=False)
            a, b = _surviving_pairs(table, bounds, lambda a, b: (group[a] != group[b])
                                    & (home[a] & guest[b] | guest[a] & home[b]))
            if not len(a):
                continue
            first = (bands[a] == bands[b]).argmax(1) == band[a]
            nodes = table.column("node").to_numpy()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("set")]
            joined: dict[int, int] = {}

            def root(x: int) -> int:
                while x in joined:
                    x = joined[x]
                return x

            links = []
            for i, j in zip(a[first].tolist(), b[first].tolist()):
                x, y = root(int(group[i])), root(int(group[j]))
                size = len(sets[i]) + len(sets[j])
                if x != y and 100 * (common := _common(sets[i], sets[j])) >= percent * (size - common):
                    joined[max(x, y)] = min(x, y)
                    links.append((nodes[i], nodes[j]))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*links)], names=["u", "v"])

    return run


def _hashed_sets(shingle: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                some = batch.slice(at, TOGETHER)
                values, sizes = shingle_sets(some.column(1).to_pylist(), shingle)
                sets = [s.tobytes() for s in np.split(values, np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(sets, pa.binary())], names=["node", "set"])

    return run


def _verified(percent: int) -> Callable:
    """Pairs whose full sets have ``100 * common >= percent * union``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                common = _common(a, b)
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _dealt(placed: DataFrame) -> DataFrame:
    """Deal ``placed(bucket, band, node, component, blocks)`` out so that all pairs of different components meet.

    One of any such pair lies outside its bucket's largest component. These outsiders are cut into slices, all sets
    into home slices, and each block takes one of either: about ``2 * BLOCK`` sets, however large the bucket is.
    """
    counts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n")) \
        .groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                               F.ceil((F.sum("n") - F.max("n")) / BLOCK).cast("int").alias("slices"),
                               F.count("*").alias("groups")).where("groups > 1")
    home = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    guest = F.when(F.col("component") != F.col("largest"), F.pmod(F.xxhash64("node", F.lit(1)), F.col("slices")).cast("int"))
    at_home = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda k: F.struct(home.alias("h"), k.alias("g")))
    as_guest = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(k.alias("h"), guest.alias("g")))
    places = F.when(guest.isNull(), at_home).otherwise(F.array_union(at_home, as_guest))
    return placed.join(counts, "bucket").withColumn("at", F.explode(places)).select(
        "bucket", (F.col("at.h").cast("long") * F.col("slices") + F.col("at.g")).alias("block"), "band", "node",
        "component", (home == F.col("at.h")).alias("home"), F.coalesce(guest == F.col("at.g"), F.lit(False)).alias("guest"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Group ``docs(doc_id, text)`` whose word shingle sets overlap by at least ``percent`` per cent.

    Words are runs without ASCII white space, A-Z taken as a-z; a text of
    fewer than ``shingle`` words has all its words as its one shingle. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    reachable over links) and ``kept`` (whether the document is that one).

    Null and wordless texts have no shingles and no links. Rows that share an
    id are returned once each and stand for the same document. A row without an
    id cannot be named by a group: its ``component_id`` is null and it is kept.
    Other columns are ignored; an empty table gives no rows.
    """
    bounds = fewest_matches(percent / 100, miss)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    found = stored(rows.mapInArrow(_signatures(shingle), "doc_id long, n_shingles long, set_a long, set_b long, "
                                                         "bands array<long>, signature binary"))
    same = ["set_a", "set_b"]
    usable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sets = found.where(usable).groupBy(same).agg(F.min("doc_id").alias("node"))
    distinct = found.join(sets.select("node"), F.col("doc_id") == F.col("node"), "left_semi") \
        .select(F.col("doc_id").alias("node"), "bands", "signature").dropDuplicates(["node"])

    # Buckets with more than one set, in blocks where they are large.
    banded = distinct.select("node", F.posexplode("bands").alias("band", "key")) \
        .select("node", "band", F.xxhash64("band", "key").alias("bucket"))
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = stored(banded.join(sizes, "bucket")
                     .select("bucket", "band", "node", blocks.alias("blocks")))
    in_bucket = members.join(distinct.select("node", "signature"), "node")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")

    def by_block(rows: DataFrame) -> DataFrame:
        return rows.repartition("bucket", "block").sortWithinPartitions("bucket", "block")

    first = stored(by_block(in_bucket.select("bucket", block.alias("block"), "node", "signature"))
                   .mapInArrow(_best_partners(bounds), "node long, partner long, weight long")
                   .groupBy("node").agg(F.max_by("partner", F.struct("weight", "partner")).alias("partner")))
    # A set may have its only partners in other blocks of its buckets.
    may_link = first.select("node").union(members.where("blocks > 1").select("node"))
    hashed = stored(rows.join(may_link.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                    .dropDuplicates(["doc_id"])
                    .mapInArrow(_hashed_sets(shingle), "node long, set binary"))

    first = first.where("node <> partner")
    links = stored(first.join(hashed.withColumnRenamed("set", "left"), "node")
                   .join(hashed.select(F.col("node").alias("partner"), F.col("set").alias("right")), "partner")
                   .select("node", "partner", "left", "right")
                   .mapInArrow(_verified(percent), "u long, v long"))
    groups = connected_components(links)

    # Second round: what may still join two groups.
    grouped = hashed.select("node").join(groups, "node", "left") \
        .select("node", F.coalesce("component", "node").alias("component"))
    still_open = _dealt(members.join(grouped, "node")).join(distinct, "node").join(hashed, "node") \
        .select("bucket", "block", "band", "node", "component", "home", "guest", "signature", "bands", "set")
    more = stored(by_block(still_open).mapInArrow(_joining_links(bounds, percent), "u long, v long"))
    groups = connected_components(links.union(more))

    labels = sets.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    linked = found.select("doc_id", "n_shingles", *same).withColumn("usable", usable)
    return linked.join(labels.withColumn("usable", F.lit(True)), [*same, "usable"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"))
