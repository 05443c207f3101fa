"""Groups of near-duplicate documents by a chosen-path set similarity join.

A document is the set of its five-word shingles.  In each of several random trees a
node picks a few minwise functions, and documents go on to the child that their minwise
shingle names; similar documents stay together with high probability, others part.
Documents in small nodes are compared exhaustively, larger nodes branch again.  Comparing
starts with the minwise shingles: documents without a possible partner in another group
leave before full sets are fetched, and the others' sets decide.

Each level parts some similar documents too, and minwise functions may fail to part a large
node at all.  So nodes branch ``LEVELS`` times at most; one that is still large then has
all its members compared, two blocks to a task.  That bounds the chance that a tree misses
a link, whatever the size of the node, and there are as many trees as ``MISSED`` asks for.

Comparing all members takes time that grows with the square of their number, too long for a
source with millions of pages of one template.  Members of such crowded nodes are parted once
more, by many fresh minwise functions at once: they meet where all functions of a band name the
same shingles.  The more members, the longer the bands, and there are enough of them for a
link to be missed ten times less often than ``MISSED`` allows.

Groups of copies never part, so work is spared where it can find nothing new: equal
sets are one node member, and a node whose members all belong to one group already is
done.  A large node is also dealt into blocks that share some of its members, which
joins a big group of copies in one step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import count
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollcount.llm.sieve import may_be_in
from pollcount.llm.storage import stored
from pollcount.llm.words import Block, blocks, mix, runs, words
from pollcount.operators.components import components_of_pairs

SHINGLE = 5

#: Minwise functions kept per document.
MINWISE = 32

#: Trees that start first, to join most groups cheaply.
FIRST_TREES = 2

#: Times that a node branches at most, and the chance at which a link at the threshold may be missed.
LEVELS, MISSED = 2, 1e-3

#: Shingles of one block of documents that are compared exhaustively.
BLOCK_SHINGLES = 400_000

#: Shingles that a document counts for at least, as sketches take time too.
LEAST_SHINGLES = 128

#: Size of the blocks that are compared in pairs, in blocks of the other kind; larger ones are copied less often.
PAIRED = 4

#: Standard deviations by which a similar pair's share of equal minwise shingles may fall short.
MARGIN = 4.5

#: Blocks of members outside a node's main group from which on the node is crowded.
CROWDED = 32

#: Similarity of pages of one template, which bands are long enough to part.
TEMPLATE = 0.6

#: Members of a large node that take part in all its blocks, on average.
SHARED = 6

_FACTORS = mix(np.arange(1, MINWISE + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in no order, and where each text's start."""
    w = words(block)
    text = w.texts()
    at = np.flatnonzero(text[SHINGLE - 1:] == text[:len(text) - SHINGLE + 1]) if len(text) >= SHINGLE else np.zeros(0, np.int64)
    hashes, owner = runs(w.hashes, SHINGLE)[at], text[at]
    counts = np.diff(w.bounds)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))  # the whole sequence is one shingle
    if len(short):
        whole = np.array([runs(w.hashes[w.bounds[i]:w.bounds[i + 1]], counts[i])[0] ^ np.uint64(counts[i]) for i in short], np.uint64)
        place = np.searchsorted(owner, short)
        hashes, owner = np.insert(hashes, place, whole), np.insert(owner, place, short)
    keys = hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    fresh = np.ones(len(keys), bool)
    fresh[order[1:]] = keys[order[1:]] != keys[order[:-1]]
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(block) + 1))


def _sums(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest (a, b) of the set and its minwise shingles (null without any)."""
    def run(batches):
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes, bounds = _shingles(block)
                n = np.diff(bounds)
                filled = np.flatnonzero(n)
                minwise = np.zeros((len(n), MINWISE), np.uint32)
                if len(filled):
                    for j, factor in enumerate(_FACTORS):
                        minwise[filled, j] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), bounds[filled])
                rows = pa.array([row.tobytes() for row in minwise], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(n)), pa.array(n.astype(np.int64)), _sums(mix(hashes), bounds),
                     _sums(mix(~hashes), bounds), rows], ["doc_id", "n_shingles", "a", "b", "minwise"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, a long, b long, minwise binary")


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """id and the full set of shingle hashes (as bytes) of the documents in ``ids``."""
    def run(batches):
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes, bounds = _shingles(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.first, len(block)), pa.array([hashes[i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary())], ["id", "shingles"])

    picked = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where(may_be_in("id", ids)).join(ids, "id", "left_semi")
    return picked.dropDuplicates(["id", "text"]).mapInArrow(run, "id long, shingles binary")


def _child(node: Column, position: Column) -> Column:
    return F.xxhash64(node, position, F.substring("minwise", (position * 4 + 1).cast("int"), F.lit(4)))


def missed(percent: int, trees: int) -> float:
    """Chance that no tree compares two documents that share ``percent`` of their shingles, if all their nodes are large."""
    share, chance = percent / 100, 0.0
    for equal in range(MINWISE + 1):  # minwise shingles that the two have in common
        p, met = equal / MINWISE, 1.0
        for _ in range(LEVELS):
            met = 1 - (1 - p * met) * (1 - (1 / share - 1) * p * met)
        chance += comb(MINWISE, equal) * share ** equal * (1 - share) ** (MINWISE - equal) * (1 - p * met) ** trees
    return chance


def _branch(members: DataFrame, percent: int) -> DataFrame:
    """Children (node, id) of nodes: each picks one minwise function, and with a chance of 100 / percent - 1 another."""
    pick = lambda salt: F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(MINWISE))
    again = F.pmod(F.xxhash64("node", F.lit("again")), F.lit(10_000)) < int(1e6 / percent - 1e4)
    children = F.array_compact(F.array(_child(F.col("node"), pick("first")), F.when(again, _child(F.col("node"), pick("second")))))
    return members.select(F.explode(F.array_distinct(children)).alias("node"), "id", "n_shingles", (F.col("level") + 1).alias("level"))


def _roots(sets: DataFrame, trees: range) -> DataFrame:
    return sets.select(F.explode(F.array(*[_child(F.lit(-1 - t), F.lit(t % MINWISE)) for t in trees])).alias("node"), "id", "n_shingles", F.lit(0).alias("level"))


def bands(percent: int, crowd: int) -> tuple[int, int]:
    """How many bands, and of how many minwise functions each, part a node of ``crowd`` blocks."""
    length = ceil(log(crowd) / -log(TEMPLATE))
    return ceil(log(MISSED / 10) / log(1 - (percent / 100) ** length)), length


def _banded(sets: DataFrame, number: int, length: int) -> DataFrame:
    """Nodes (node, id, n_shingles, level) of full sets (id, shingles), one for each band; they don't branch."""
    factors = (mix(np.arange(MINWISE, MINWISE + number * length, dtype=np.uint64)) | np.uint64(1)).reshape(number, length)

    def run(batches):
        for batch in batches:
            for block in blocks(batch.column("shingles")):
                hashes, bounds = block.data.view(np.uint64), block.offsets // 8
                nodes = np.repeat(np.arange(1, number + 1, dtype=np.uint64)[:, None], len(block), axis=1)
                for band, chosen in enumerate(factors):
                    for factor in chosen:
                        nodes[band] = mix(nodes[band] ^ np.minimum.reduceat((hashes * factor) >> np.uint64(32), bounds[:-1]))
                ids = batch.column("id").slice(block.first, len(block)).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64).ravel()), pa.array(np.tile(ids, number)),
                                                  pa.array(np.tile(np.diff(bounds), number))], ["node", "id", "n_shingles"])

    return sets.where("length(shingles) > 0").mapInArrow(run, "node long, id long, n_shingles long").withColumn("level", F.lit(LEVELS + 1))


def _mixed(known: DataFrame) -> DataFrame:
    """Nodes with members of several components: n, blocks, the heaviest component (main), and blocks of it and of the others for pairs."""
    weight = F.sum(F.greatest("n_shingles", F.lit(LEAST_SHINGLES)))
    in_blocks = lambda weight, size: F.ceil(weight / size)
    return (known.groupBy("node", "component").agg(F.count("*").alias("n"), weight.alias("weight"))
            .groupBy("node").agg(F.count("*").alias("components"), F.sum("n").alias("n"), F.sum("weight").alias("weight"),
                                 F.max(F.struct("weight", "component")).alias("most"))
            .where("components > 1")
            .select("node", "n", in_blocks(F.col("weight"), BLOCK_SHINGLES).alias("blocks"), F.col("most.component").alias("main"),
                    in_blocks(F.col("most.weight"), PAIRED * BLOCK_SHINGLES).alias("main_blocks"),
                    in_blocks(F.col("weight") - F.col("most.weight"), PAIRED * BLOCK_SHINGLES).alias("other_blocks")))


def _in_pairs() -> Column:
    """Tasks of a member of a large node: any two members meet in one, unless both are of the main component."""
    main, others, every = F.col("component") == F.col("main"), F.col("other_blocks"), F.col("other_blocks") + F.col("main_blocks")
    place = F.xxhash64("id", "node")
    own = F.when(main, others + F.pmod(place, F.col("main_blocks"))).otherwise(F.pmod(place, others))
    partners = F.filter(F.sequence(F.lit(0), F.when(main, others).otherwise(every) - 1), lambda b: b != own)
    return F.transform(partners, lambda b: F.least(b, own) * every + F.greatest(b, own))


def links(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all groups in a block which similar members connect; a spanning forest, not all pairs."""
    sizes = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    mark = np.zeros(shingle.max() + 1, np.int32)
    open_ = np.ones(len(ids), bool)
    for seed in range(len(ids)):
        if not open_[seed]:
            continue
        queue = list(np.flatnonzero(open_ & (groups == groups[seed])))
        open_[queue] = False
        while queue and open_.any():
            i = queue.pop()
            own = shingle[starts[i]:starts[i] + sizes[i]]
            mark[own] = 1
            shared = np.add.reduceat(mark[shingle], starts)
            mark[own] = 0
            similar = np.flatnonzero(open_ & (100 * shared >= percent * (sizes[i] + sizes - shared)))
            if len(similar):
                yield from ((int(ids[i]), int(ids[j])) for j in similar)
                reached = np.flatnonzero(open_ & np.isin(groups, groups[similar]))
                open_[reached] = False
                queue.extend(reached)


def _by_block(members: DataFrame, column: str, schema: str, compare: Callable[[np.ndarray, np.ndarray, list], Sequence]) -> DataFrame:
    """What ``compare`` makes of the ids, components and values of ``column`` of each block, as rows of ``schema``."""
    names, types = zip(*(x.split() for x in schema.split(", ")))

    def run(batches):
        held, block = [], None

        def found():
            if len(held) > 1:
                ids, groups, values = zip(*held)
                rows = compare(np.array(ids), np.array(groups), values)
                if len(rows):
                    columns = [np.full(len(rows), block)] * (names[0] == "block") + list(np.array(rows).T)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            for key, *row in zip(*(batch.column(c).to_pylist() for c in ("block", "id", "component", column))):
                if key != block:
                    yield from found()
                    held, block = [], key
                held.append(row)
        yield from found()

    return members.select("block", "id", "component", column).repartition("block").sortWithinPartitions("block").mapInArrow(run, schema)


def _promising(members: DataFrame, percent: int) -> DataFrame:
    """Members (block, id, component) with a member of another group whose minwise shingles are alike enough."""
    share = percent / 100
    least = MINWISE * share - MARGIN * (MINWISE * share * (1 - share)) ** 0.5

    def compare(ids, groups, minwise):
        minwise = np.frombuffer(b"".join(minwise), np.int32).reshape(len(ids), MINWISE)
        hopeful = np.zeros(len(ids), bool)
        for i in range(len(ids)):
            alike = ((minwise[i + 1:] == minwise[i]).sum(axis=1) >= least) & (groups[i + 1:] != groups[i])
            hopeful[i + 1:] |= alike
            hopeful[i] |= alike.any()
        return np.stack([ids, groups], axis=1)[hopeful]

    return _by_block(members, "minwise", "block long, id long, component long", compare)


def _compare(members: DataFrame, percent: int) -> DataFrame:
    """Links (id, other) within each block; ``members`` has block, id, component and shingles."""
    return _by_block(members, "shingles", "id long, other long",
                     lambda ids, groups, sets: list(links(ids, groups, [np.frombuffer(s, np.uint64) for s in sets], percent)))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    Documents are linked if their sets share at least ``percent`` of all shingles in
    either; component_id is the smallest doc_id that links reach, and the row that has it
    is kept.  A text of fewer than five words is one shingle; one without words, or a null
    one, is linked with nothing.  Rows with a null doc_id are kept and linked with nothing.
    """
    sketched = stored(sketch(docs), "sketches")
    sets = stored(sketched.where("n_shingles > 0 and doc_id is not null").groupBy("a", "b")
                  .agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("n_shingles"), F.any_value("minwise").alias("minwise")), "distinct-sets")

    trees = next(n for n in count(FIRST_TREES + 1) if missed(percent, n) <= MISSED)
    met = _roots(sets, range(trees)).groupBy("node").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high").select("node")
    roots = stored(_roots(sets, range(trees)).join(met, "node", "left_semi"), "root-nodes")

    first = _roots(sets, range(FIRST_TREES)).select("node").distinct()
    waiting = [roots.join(first, "node", "left_semi"), roots.join(first, "node", "left_anti")]
    found: list[DataFrame] = []
    full: DataFrame | None = None
    component = None
    large = None
    parted = None
    depth = 0
    while waiting or large is not None or parted is not None:
        starts = ([waiting.pop(0)] if waiting else []) + ([_branch(large.join(sets.select("id", "minwise"), "id"), percent)] if large is not None else [])
        starts += [parted] if parted is not None else []
        nodes = reduce(DataFrame.union, [s.select("node", "id", "n_shingles", "level") for s in starts])
        known = nodes.join(component, "id", "left") if component is not None else nodes.withColumn("component", F.lit(None).cast("long"))
        known = stored(known.withColumn("component", F.coalesce("component", "id")), "nodes")
        members = stored(known.join(_mixed(known), "node"), "mixed-nodes")
        branches = (F.col("blocks") > 1) & (F.col("level") < LEVELS)
        crowded = (F.col("other_blocks") > CROWDED) & (F.col("level") == LEVELS)
        sizes = members.agg(F.count("*").alias("n"), F.count_if(branches).alias("branching"), F.max(F.when(crowded, F.col("other_blocks"))).alias("crowd")).first()
        if sizes.n:
            own = F.pmod(F.xxhash64("id", F.lit(depth)), F.col("blocks"))
            in_all = F.pmod(F.xxhash64("id", "node"), F.col("n")) < SHARED
            some = F.when(in_all, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
            dealt = members.withColumn("part", F.explode(F.when(branches | crowded | (F.col("blocks") == 1), some).otherwise(_in_pairs())))
            dealt = dealt.select(F.xxhash64("node", "part").alias("block"), "id", "component").join(sets.select("id", "minwise"), "id")
            hopeful = stored(_promising(dealt, percent), "promising-members")
            new = hopeful.select("id").distinct()
            new = stored(_sets(docs, new if full is None else new.join(full.select("id"), "id", "left_anti")), "full-sets")
            full = new if full is None else full.union(new)
            found.append(stored(_compare(hopeful.join(full, "id"), percent), "links"))
            component = stored(components_of_pairs(reduce(DataFrame.union, found)).withColumnRenamed("node", "id"), "components")
        large = members.where(branches).select("node", "id", "n_shingles", "level") if sizes.branching else None
        parted = _banded(_sets(docs, members.where(crowded).select("id").distinct()), *bands(percent, sizes.crowd)) if sizes.crowd else None
        depth += 1

    by_set = sets.select("a", "b", "id")
    if component is not None:
        by_set = by_set.join(component, "id", "left")
    else:
        by_set = by_set.withColumn("component", F.col("id"))
    linked = F.col("n_shingles") > 0
    return (sketched.select("doc_id", "n_shingles", "a", "b").join(by_set.select("a", "b", F.coalesce("component", "id").alias("component")), ["a", "b"], "left")
            .select("doc_id", "n_shingles", F.when(linked & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
