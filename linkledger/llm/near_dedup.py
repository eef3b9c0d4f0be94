"""Near-duplicate documents: MinHash, banding, verification and components.

1. Every text becomes the set of its distinct word shingles and a signature:
   the minima of many universal hash functions over that set.
2. Documents with equal sets collapse to one representative each, so a group
   of exact copies costs one row from here on.
3. Signatures are cut into bands; representatives sharing a band share a
   bucket. Each member proposes its most similar fellow members; proposals are
   verified on the full shingle sets and merged by star contraction.
4. Where a bucket still holds several components with members that could be
   similar, by their signatures, those are all compared on their full sets.

Large buckets are cut into blocks, compared by separate tasks. For proposals a
block meets itself and the bucket's first block, so rows and comparisons grow
with the members, not with their pairs. This joins the many variants of one text;
later only members outside a bucket's largest component meet all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from linkledger.llm.star_components import components
from linkledger.llm.storage import kept
from linkledger.llm.tokens import joined, mix, shingles, slices, text_column, word_hashes
from linkledger.sources.tables import read_table

BANDS, ROWS = 28, 4       # a pair at similarity 0.75 shares no band once in 40,000
BLOCK = 2048              # members compared with each other in one group, at most
BLOCK_SHINGLES = 1 << 21  # and the shingles that they may have together
KEYS = ["bucket", "low", "high"]
SMALL_BUCKET = 32         # members; buckets up to this size are compared many at a time
PARTNERS = 2              # similar members that each member proposes first
MARGIN = 0.16             # four standard errors of a 112-value signature


def _documents(batches: Iterator[pa.RecordBatch], size: int):
    """Slices of (ids, shingle hashes, bounds) over Arrow batches of (id, text)."""
    with np.errstate(over="ignore"):
        for batch in batches:
            texts = text_column(batch.column(1))
            for first, last in slices(texts):
                words, bounds = word_hashes(*joined(texts, first, last))
                yield batch.column(0).slice(first, last - first), *shingles(words, bounds, size)


def _list(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per row of ``(id, text)``: set size, set fingerprint and signature, which
    holds 16 bits for each minimum, those of a band side by side."""
    def run(batches):
        rng = np.random.default_rng(8)
        scale = rng.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        shift = rng.integers(0, 2**63, BANDS * ROWS, np.uint64)
        for ids, hashes, bounds in _documents(batches, size):
            n = len(ids)
            sets = [np.unique(hashes[bounds[i]:bounds[i + 1]]) for i in range(n)]
            full = np.flatnonzero(np.diff(bounds))
            minima = np.zeros((n, BANDS * ROWS), np.uint64)
            for k in range(BANDS * ROWS if len(full) else 0):
                minima[full, k] = np.minimum.reduceat(hashes * scale[k] + shift[k], bounds[full])
            short = (mix(minima) >> np.uint64(48)).astype("<u2")
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array([row.tobytes() for row in short], pa.binary()),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "signature"])
    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, "
                                "signature binary")


def _buckets() -> Column:
    """The bucket of each band of a signature."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.xxhash64(
        band, F.substring(F.col("signature"), band * (2 * ROWS) + 1, F.lit(2 * ROWS))))


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """The distinct shingle hashes of every row of ``(id, text)``."""
    def run(batches):
        for ids, hashes, bounds in _documents(batches, size):
            sets = [np.unique(hashes[bounds[i]:bounds[i + 1]]) for i in range(len(ids))]
            ends = np.cumsum([0] + [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [ids, _list(np.concatenate(sets).view(np.int64), ends)], ["doc_id", "hashes"])
    return docs.mapInArrow(run, "doc_id long, hashes array<long>")


def _similar(table: pa.Table, floor: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Members of one bucket whose signatures agree in ``floor`` of their places
    at least: their rows in ``table`` and that share. All partners of a row in
    the first array come together. Small buckets are compared all at once."""
    ends, side = _cuts(table), table.column("side").to_numpy()
    sig = np.frombuffer(b"".join(table.column("signature").to_pylist()), "<u2").reshape(len(side), -1)
    width = np.diff(ends)
    rows = np.flatnonzero(np.repeat(width <= SMALL_BUCKET, width))
    for part in np.array_split(rows, len(rows) // 2048 + 1):
        bucket = np.searchsorted(ends, part, "right") - 1
        size = width[bucket]
        i = np.repeat(part, size)
        j = np.arange(len(i)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(ends[bucket], size)
        fit = (i != j) & ((side[i] < 0) | (side[i] < side[j]))
        i, j = i[fit], j[fit]
        alike = (sig[i] == sig[j]).mean(1, dtype=np.float32)
        near = alike >= floor
        yield i[near], j[near], alike[near]
    for k in np.flatnonzero(width > SMALL_BUCKET):
        everything = np.arange(ends[k], ends[k + 1])
        rows, cols = _sides(side[everything])
        for part in np.array_split(everything[rows], len(rows) // 64 + 1):
            same = np.zeros((len(part), len(cols)), np.uint16)
            for place in sig.T:
                same += place[part][:, None] == place[everything[cols]][None, :]
            same[part[:, None] == everything[cols][None, :]] = 0
            i, j = np.nonzero(same >= max(floor * sig.shape[1], 1))
            yield part[i], everything[cols[j]], same[i, j] / np.float32(sig.shape[1])


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Exact intersection sizes of all sets of a group."""
    n = len(sets)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    shared = np.bincount(column, minlength=len(values)) > 1
    dense = (np.cumsum(shared) - 1)[column]
    order = np.argsort(np.where(shared[column], dense, len(values)), kind="stable")
    order = order[:int(shared[column].sum())]
    total, width = np.zeros((n, n), np.float32), 4096
    for start in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(dense[order], [start, start + width])
        part = np.zeros((n, min(width, int(shared.sum()) - start)), np.float32)
        part[row[order[low:high]], dense[order[low:high]] - start] = 1
        total += part @ part.T
    return total


def _cuts(table: pa.Table) -> np.ndarray:
    """Where each group of equal keys begins in a sorted table, and its end."""
    keys = np.stack([table.column(c).to_numpy() for c in KEYS])
    return np.array([0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), table.num_rows])


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that split no group of equal keys, from batches sorted by them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        if table.num_rows:
            last = int(_cuts(table)[-2])
            if last:
                yield table.slice(0, last)
            rest = table.slice(last)
    if rest is not None and rest.num_rows:
        yield rest


def _each_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for table in _whole_buckets(batches):
        ends = _cuts(table)
        for a, b in zip(ends[:-1], ends[1:]):
            yield table.slice(a, b - a)


def _sides(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows to compare with each other: a block with itself, or two blocks."""
    everything = np.arange(len(side))
    return (everything, everything) if side[0] < 0 else (everything[side == 0], everything[side == 1])


def _propose(partners: int, floor: float):
    """Pair each member of a bucket with its most similar fellow members."""
    def run(batches):
        for table in _whole_buckets(batches):
            doc = table.column("doc_id").to_numpy()
            for i, j, alike in _similar(table, floor):
                order = np.lexsort([j, -alike, i])
                i, j = i[order], j[order]
                best = np.arange(len(i)) - np.searchsorted(i, i) < partners
                a, b = doc[i[best]], doc[j[best]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
    return run


def _unsettled(floor: float):
    """Members that may be similar to a fellow member of another component."""
    def run(batches):
        for table in _whole_buckets(batches):
            home = table.column("component").to_numpy()
            open_ = np.zeros(len(home), bool)
            for i, j, _ in _similar(table, floor):
                apart = home[i] != home[j]
                open_[i[apart]] = open_[j[apart]] = True
            if open_.any():
                yield from (table.drop_columns(["signature"])
                            .filter(pa.array(open_)).combine_chunks().to_batches())
    return run


def _confirm(threshold: float):
    """Links between members of different components, by their full sets; one
    link is enough for each pair of components in a bucket."""
    def run(batches):
        for table in _each_bucket(batches):
            rows, cols = _sides(table.column("side").to_numpy())
            home, doc = (table.column(c).to_numpy() for c in ("component", "doc_id"))
            sets = [s.values.to_numpy() for s in table.column("hashes")]
            size = np.array([len(s) for s in sets])
            common = _common(sets)[np.ix_(rows, cols)]
            linked = common >= threshold * (size[rows][:, None] + size[cols][None, :] - common)
            i, j = np.nonzero(linked & (home[rows][:, None] < home[cols][None, :])
                              if rows is cols else
                              linked & (home[rows][:, None] != home[cols][None, :]))
            _, one = np.unique(np.stack([home[rows[i]], home[cols[j]]]), axis=1, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[rows[i[one]]]), pa.array(doc[cols[j[one]]])], ["a", "b"])
    return run


def _blocks(counted: Column) -> Column:
    """How many blocks the counted members of a bucket need."""
    return F.greatest(F.ceil(F.count(F.when(counted, 1)) / BLOCK),
                      F.ceil(F.sum(F.when(counted, F.col("n_shingles"))) / BLOCK_SHINGLES)).cast("int")


def _together(members: DataFrame, mine: Column, others: Column, *columns: str) -> DataFrame:
    """Bring each bucket's members together by pairs of blocks: a member's own
    block with each of ``others``."""
    return (members.withColumn("mine", mine.cast("int")).withColumn("other", F.explode(others))
            .withColumn("low", F.least("mine", "other"))
            .withColumn("high", F.greatest("mine", "other"))
            .withColumn("side", F.when(F.col("low") == F.col("high"), -1)
                        .otherwise((F.col("mine") == F.col("high")).cast("int")))
            .select(*KEYS, "side", "doc_id", *columns)
            .repartition(*KEYS).sortWithinPartitions(*KEYS))


def _with_first_block(members: DataFrame, *columns: str) -> DataFrame:
    """Each block of a bucket with itself and with the bucket's first block."""
    sizes = members.groupBy("bucket").agg(_blocks(F.lit(True)).alias("blocks"))
    return _together(members.join(sizes, "bucket"), F.pmod(F.xxhash64("doc_id"), F.col("blocks")),
                     F.when(F.col("mine") == 0, F.sequence(F.lit(0), F.col("blocks") - 1))
                     .otherwise(F.array(F.lit(0), F.col("mine"))), *columns)


def _across_components(members: DataFrame, *columns: str) -> DataFrame:
    """Buckets that hold several components. In a large one, members of its
    largest component meet only the members outside it."""
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    largest = (parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.max_by(
        "component", F.struct("size", "component")).alias("largest")).filter("parts > 1").drop("parts"))
    members = members.join(largest, "bucket")
    inside = F.col("component") == F.col("largest")
    sizes = members.groupBy("bucket").agg(_blocks(F.lit(True)).alias("blocks"), _blocks(~inside).alias("outer"))
    # A bucket of one block is compared as a whole.
    sizes = sizes.withColumn("outer", F.when(F.col("blocks") == 1, 1).otherwise(F.col("outer"))) \
        .withColumn("inner", F.when(F.col("blocks") == 1, 0).otherwise(F.col("blocks")))
    inside = inside & (F.col("inner") > 0)
    place = F.xxhash64("doc_id")
    return _together(members.join(sizes, "bucket"),
                     F.when(inside, F.col("outer") + F.pmod(place, F.col("inner")))
                     .otherwise(F.pmod(place, F.col("outer"))),
                     F.sequence(F.lit(0), F.col("outer") - 1 + F.when(inside, 0).otherwise(F.col("inner"))),
                     *columns)


def near_duplicates(docs: DataFrame, threshold: float = 0.75, shingle: int = 5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word-shingle sets have Jaccard similarity of at
    least ``threshold``, directly or through a chain of such links.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (smallest id in the group, the document's own when it
    stands alone) and ``kept`` (true for that smallest id). Null, empty and
    blank texts have an empty set and link with nothing. Rows without an id
    can't be linked: they come back with a null component and are kept.
    Repeated rows repeat their result. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    signed = kept(signatures(texts, shingle), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    copies = (signed.filter("n_shingles > 0 and doc_id is not null")
              .groupBy(*same_set).agg(F.min("doc_id").alias("first_id")))
    first = kept(signed.filter("n_shingles > 0")
                 .join(copies.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
                 .dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "signature"), "first")
    # Most buckets hold one document: find the others before signatures move.
    placed = first.select("doc_id", F.explode(_buckets()).alias("bucket"))
    crowded = placed.groupBy("bucket").count().filter("count > 1").select("bucket")
    members = kept(placed.join(crowded, "bucket").join(first, "doc_id"), "members")

    texts = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = kept(shingle_sets(texts, shingle).dropDuplicates(["doc_id"]), "sets")
    floor = threshold - MARGIN
    pairs = (_with_first_block(members, "signature")
             .mapInArrow(_propose(PARTNERS, floor), "a long, b long").distinct())
    left = sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    links = kept(pairs.join(left, "a").join(right, "b")
                 .filter(common >= threshold * (F.size("x") + F.size("y") - common))
                 .select("a", "b"), "links")

    home = components(links).select(F.col("node").alias("doc_id"), "component")
    placed = members.join(home, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    unsettled = (_across_components(placed, "component", "signature")
                 .mapInArrow(_unsettled(floor), "bucket long, low int, high int, side int, "
                                                "doc_id long, component long"))
    more = (unsettled.join(sets, "doc_id").repartition(*KEYS).sortWithinPartitions(*KEYS)
            .mapInArrow(_confirm(threshold), "a long, b long"))
    home = (components(links.union(more))
            .select(F.col("node").alias("first_id"), "component"))

    groups = (copies.join(home, "first_id", "left")
              .select(*same_set, F.coalesce("component", "first_id").alias("component")))
    return (signed.select("doc_id", *same_set).join(groups, same_set, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"))
