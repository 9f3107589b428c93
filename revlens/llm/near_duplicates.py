"""Groups of near-duplicate documents, by MinHash bands and Bayesian verification.

A document is the set of its word shingles.  Equal sets are merged first, so
thousands of copies count as one.  Sets that agree in a whole band of MinHash
values are candidates.  A pair of candidates is verified in two steps: batches
of the signatures are compared, and after each batch the pair is dropped if,
given the agreement so far, it is all but impossible that it is similar enough;
what is left is compared by its full sets.

Not all pairs of a bucket are compared.  First each set is linked to one pivot of
its buckets, which joins most groups.  Then only sets that still lie in other
components than their bucket mates are compared with those.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.blocks import Block, select_texts, text_blocks
from revlens.llm.components import connected_components
from revlens.llm.hashing import Sequence, mix

#: At a similarity of 0.8, a pair shares no band with a probability of 3 in a million.
BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
BATCH = 32
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in order of text and hash, and the text of each.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    start, stop = block.words()
    doc = block.doc_of(start)
    text = Sequence(block.word_hashes(start, stop, lower=True))
    n = len(doc) - words + 1
    at = np.flatnonzero(doc[:n] == doc[words - 1:]) if n > 0 else np.zeros(0, np.int64)
    count = np.bincount(doc, minlength=len(block.ids))
    short = np.flatnonzero((count > 0) & (count < words))
    first = np.searchsorted(doc, short)
    hashes = np.concatenate([text.spans(at, at + words), text.spans(first, first + count[short])])
    owner = np.concatenate([doc[at], short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], owner[fresh]


def signatures(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """MinHash values (32 bits each) of the sets that begin at the given places."""
    out = np.empty((len(begin), HASHES), np.uint32)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = np.minimum.reduceat(hashes * factor, begin) >> np.uint64(32)
    return out


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each number of batches compared: the fewest agreeing values with which a pair goes on.

    With a uniform prior, the chance that the similarity is at least t after m
    of n values agreed is that of at most m successes in n + 1 trials of chance t.
    """
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        least.append(m)
    return least


def likely(one: np.ndarray, other: np.ndarray, least: list[int]) -> np.ndarray:
    """Indices of the rows of ``other`` that stay possible matches of ``one`` (a signature, or one per row)."""
    left, agreed = np.arange(len(other)), np.zeros(len(other), np.int64)
    for k, m in enumerate(least):
        part = slice(k * BATCH, (k + 1) * BATCH)
        mine = one[part] if one.ndim == 1 else one[left, part]
        agreed = agreed + (other[left, part] == mine).sum(1)
        left, agreed = left[agreed >= m], agreed[agreed >= m]
    return left


def _array(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def comparisons(placed: DataFrame, chunk: int) -> DataFrame:
    """The parts that members of buckets belong to, and those that each is compared ``with``.

    Buckets whose members (``bucket``, ``band``, ``doc_id``) are all in one
    ``component`` are left out.  In others, members of the largest component are only
    compared with strays, so a few strays don't have a large group compared with itself.
    """
    parties = placed.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    split = (parties.groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("n"), F.count("*").alias("parties"))
             .where("parties > 1"))
    # Members of a bucket's largest component aren't compared with each other, only with strays.
    main = F.col("component") == F.col("main.component")
    stray_parts = F.ceil((F.col("n") - F.col("main.size")) / chunk).cast("int")
    main_parts = F.ceil(F.col("main.size") / chunk).cast("int")
    draw = F.xxhash64("doc_id")
    small = F.col("n") <= chunk  # one part, and so one copy of each member
    part = F.when(small, 0).when(main, stray_parts + F.pmod(draw, main_parts)).otherwise(F.pmod(draw, stray_parts)).cast("int")
    others = F.when(small, 1).otherwise(stray_parts + F.when(main, 0).otherwise(main_parts))
    return (placed.join(split, "bucket").withColumn("part", part).withColumn("with", F.sequence(F.lit(0), others - 1))
            .select("bucket", "band", "doc_id", "component", "part", "with"))


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, miss: float = 1e-6,
                    id_col: str = "doc_id", text_col: str = "text", chunk: int = 1024) -> DataFrame:
    """The group of each document.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles (A-Z in lower case) is ``similarity`` or more.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to, its own included) and ``kept`` (whether that is its own).
    Documents without words are linked with nothing; rows with the same id are
    taken to have the same text.  ``miss`` is the chance at
    which a pair is dropped before its full sets are compared.  Sets of one
    bucket are compared in pieces of ``chunk``.
    """
    texts = select_texts(docs, id_col, text_col)
    least = least_matches(similarity, miss)

    def signed(batches):
        for block in text_blocks(batches):
            hashes, owner = shingles(block, words)
            some, begin = np.unique(owner, return_index=True)
            size = np.bincount(owner, minlength=len(block.ids))
            marks = np.full((len(block.ids), 2), None, object)
            signature = np.full(len(block.ids), None, object)
            if len(some):
                sums = np.stack([np.add.reduceat(mix(hashes ^ np.uint64(k)), begin) for k in (1, 2)], 1).view(np.int64)
                marks[some] = sums
                signature[some] = [s.tobytes() for s in signatures(hashes, begin)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block.ids), "n_shingles": pa.array(size), "s": pa.array(marks[:, 0], pa.int64()),
                "t": pa.array(marks[:, 1], pa.int64()), "signature": pa.array(signature, pa.binary())})

    # The buckets of a signature take less than half of its room.
    buckets = F.expr(f"transform(sequence(0, {BANDS - 1}), b -> xxhash64(b, substring(signature, b * {4 * ROWS} + 1, {4 * ROWS})))")
    rows = (texts.mapInArrow(signed, "doc_id long, n_shingles long, s long, t long, signature binary")
            .select("doc_id", "n_shingles", "s", "t", buckets.alias("buckets")).checkpoint())
    equal = rows.where("s IS NOT NULL").groupBy("s", "t").agg(F.min("doc_id").alias("doc_id"))
    sets = rows.select("doc_id", "s", "t", "buckets").join(equal, ["doc_id", "s", "t"], "left_semi")

    banded = sets.select("doc_id", F.posexplode("buckets").alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = banded.join(shared, "bucket").checkpoint()

    # Full sets of the texts that have candidates; signing them again is cheaper than moving all signatures.
    some = members.select("doc_id").distinct()

    def hashed(batches):
        for block in text_blocks(batches):
            hashes, owner = shingles(block, words)
            some, begin = np.unique(owner, return_index=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(block.ids[some]), pa.ListArray.from_arrays(pa.array(np.append(begin, len(owner)).astype(np.int32)),
                                                             pa.array(hashes.view(np.int64))),
                pa.array([x.tobytes() for x in signatures(hashes, begin)] if len(begin) else [], pa.binary())],
                ["doc_id", "shingles", "signature"])

    full = (texts.join(some, "doc_id", "left_semi").mapInArrow(hashed, "doc_id long, shingles array<long>, signature binary")
            .dropDuplicates(["doc_id"]).checkpoint())

    def both(pairs, *columns):
        for side in ("a", "b"):
            pairs = pairs.join(full.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
        return pairs

    def possible(batches):
        for batch in batches:
            if batch.num_rows:
                left = likely(_array(batch.column("signature_a")), _array(batch.column("signature_b")), least)
                yield batch.select(["a", "b"]).take(pa.array(left))

    def confirmed(pairs):
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        union = F.size("shingles_a") + F.size("shingles_b") - common
        return both(pairs, "shingles").where(100 * common >= round(100 * similarity) * union).select("a", "b")

    pairs = members.where("doc_id <> pivot").groupBy("doc_id").agg(F.min("pivot").alias("b")).withColumnRenamed("doc_id", "a")
    links = confirmed(both(pairs, "signature").select("a", "b", "signature_a", "signature_b")
                      .mapInArrow(possible, "a long, b long")).checkpoint()

    # Buckets whose sets aren't all in one component yet.
    known = connected_components(links).select(F.col("id").alias("doc_id"), "component").checkpoint()
    placed = (members.select("doc_id", "band", "bucket").join(known, "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    open_sets = (comparisons(placed, chunk).join(full.select("doc_id", "signature", "shingles"), "doc_id")
                 .withColumn("with", F.explode("with"))
                 .select("bucket", "band", "doc_id", "component", "signature", "shingles", "part",
                         F.least("part", "with").alias("i"), F.greatest("part", "with").alias("j")))

    def across(group: pa.Table) -> pa.Table:
        return _across(group, least, similarity)

    found = open_sets.groupBy("bucket", "i", "j").applyInArrow(across, "a long, b long").distinct()
    links = links.unionByName(found)
    component = connected_components(links).select(F.col("id").alias("first"), "component")
    return (rows.select("doc_id", "n_shingles", "s", "t")
            .join(equal.withColumnRenamed("doc_id", "first").join(component, "first", "left"), ["s", "t"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _across(group: pa.Table, least: list[int], similarity: float) -> pa.Table:
    """Links between two parts of a bucket, or within one, that join different components.

    Possible matches are compared by their full sets.  A set that already came
    into a component isn't compared with the rest of it.
    """
    ids, component = group.column("doc_id").to_numpy(), group.column("component").to_numpy()
    part, signature = group.column("part").to_numpy(), _array(group.column("signature"))
    shingles = group.column("shingles").combine_chunks()
    begin, hashes = shingles.offsets.to_numpy(), shingles.values.to_numpy()
    sets = [hashes[a:b] for a, b in zip(begin[:-1], begin[1:])]
    band = group.column("band")[0].as_py()
    bands = signature.reshape(len(ids), BANDS, ROWS)
    within = group.column("i")[0].as_py() == group.column("j")[0].as_py()
    _, place, size = np.unique(component, return_inverse=True, return_counts=True)
    # The largest component needs no turn of its own: the others are compared with it.
    turns = np.flatnonzero(place != size.argmax())
    done, found = np.zeros(len(ids), bool), []
    for i in turns:
        done[i] = True
        others = np.flatnonzero(~done & (place != place[i]) & (within | (part != part[i])))
        hits = others[likely(signature[i], signature[others], least)]
        # A pair is compared in the first band that it shares.
        hits = hits[~(bands[hits, :band] == bands[i, :band]).all(2).any(1)]
        for j in hits:
            if place[j] == place[i]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= round(100 * similarity) * (len(sets[i]) + len(sets[j]) - common):
                found.append((max(ids[i], ids[j]), min(ids[i], ids[j])))
                place[place == place[i]] = place[j]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
