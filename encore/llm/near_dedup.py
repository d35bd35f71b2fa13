"""Near-duplicate documents: b-bit MinHash signatures joined under a Hamming distance, links confirmed on full sets.

1. Each text becomes its set of word shingles, and a signature of 40 MinHash values cut to 16 bits.
   Documents with the same set form one class and are handled as one from here on.
2. The signature is cut into 8 chunks of 5 values. If two signatures differ in at most 15 values, some chunk
   differs in at most one (pigeonhole), so enumerating the one allowed error - five keys per chunk, each
   leaving out one value - puts every such pair into a common bucket. A pair with a similarity of 0.8 shares
   none of its 40 buckets with a chance of about 2 in 100,000, one with 0.85 in 2,000,000.
3. Buckets compare signatures and pass on only a spanning forest of the pairs within `ACCEPTED` differences;
   its components are families, which hold every candidate pair.
4. Within a family, full shingle sets are intersected (as a matrix product) and the true links found. Again only
   a spanning forest leaves the task, and its components are the groups of near-duplicates.

Copies never expand into pairs. A bucket or family too large for one task is dealt over blocks, and each pair of
blocks is compared in a task of its own: memory stays bounded and no pair is skipped, while the comparisons of
such a group still grow with the square of its distinct texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.word_arrays import mixed, shingle_sets, text_slices, whole_groups
from encore.llm.work_tables import broadcast_if_small, deal_pairs, text_key
from encore.session import ship_package
from encore.sources.tables import written

CHUNKS, CHUNK = 8, 5
VALUES = CHUNKS * CHUNK
GUARANTEED = 2 * CHUNKS - 1  # differing values up to which a common bucket is certain
ACCEPTED = 20  # pairs beyond the guarantee that happen to meet count up to here
BUCKET_BLOCK = 2_000  # signatures of a bucket that a task compares with as many others
FAMILY_BLOCK, FAMILY_SHINGLES = 1_000, 1_000_000  # texts of a family, and shingles in them
_COLUMNS = 4_096  # shingles per step of the matrix product


def minhash(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The signature of each non-empty shingle set: one row of 16-bit values per set."""
    seeds = mixed(np.arange(1, 2 * VALUES + 1, dtype=np.uint64)) | np.uint64(1)
    lowest = [np.minimum.reduceat(shingles * a + b, bounds) for a, b in zip(seeds[::2], seeds[1::2], strict=True)]
    return (mixed(np.stack(lowest, 1)) >> np.uint64(48)).astype("<u2")


def bucket_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, one key per chunk and left-out value: signatures that agree on the rest share it."""
    wide = signatures.astype(np.uint64).reshape(len(signatures), CHUNKS, CHUNK)
    keys = np.empty((len(signatures), CHUNKS, CHUNK), np.uint64)
    for out in range(CHUNK):
        rest = [i for i in range(CHUNK) if i != out]
        packed = sum(wide[:, :, i] << np.uint64(16 * k) for k, i in enumerate(rest))
        keys[:, :, out] = mixed(packed + mixed(np.arange(1, CHUNKS + 1, dtype=np.uint64) * np.uint64(8) + np.uint64(out)))
    return keys.reshape(len(signatures), VALUES).view(np.int64)


def _sketch(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            shingles, bounds = shingle_sets(part.column("text"), words)
            size = np.diff(bounds)
            full = size > 0
            one, two, signature = np.zeros(len(size), np.uint64), np.zeros(len(size), np.uint64), [None] * len(size)
            if full.any():
                at = bounds[:-1][full]
                one[full], two[full] = np.add.reduceat(shingles, at), np.add.reduceat(mixed(shingles), at)
                for i, row in zip(np.flatnonzero(full), minhash(shingles, at), strict=True):
                    signature[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("key"), pa.array(size.astype(np.int64)), pa.array(one.view(np.int64)),
                 pa.array(two.view(np.int64)), pa.array(signature, pa.binary())],
                ["doc_id", "key", "n_shingles", "set1", "set2", "signature"])

    return sketch


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 4_000):
            part = batch.slice(at, 4_000)
            raw = part.column("signature")
            keys = bucket_keys(np.frombuffer(b"".join(raw.to_pylist()), "<u2").reshape(-1, VALUES))
            rows = pa.array(np.repeat(np.arange(part.num_rows), VALUES))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), part.column("node").take(rows)],
                                             ["key", "node"])


def forest(nodes: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of the graph in which `near(i, others)` marks the neighbours of i, as (root, node) pairs.

    Each position is compared with those not reached yet, so a dense group takes about one pass.
    """
    left, links = np.argsort(nodes, kind="stable"), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            hit = near(reached.pop(), left)
            links += [(int(nodes[root]), int(nodes[i])) for i in left[hit]]
            reached += left[hit].tolist()
            left = left[~hit]
    return links


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _near_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "task"):
        task, nodes = table.column("task").to_numpy(), table.column("node").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]]))
        sizes = np.diff(np.append(starts, len(task)))
        together = np.flatnonzero(np.repeat(sizes > 1, sizes))
        raw = table.column("signature").take(pa.array(together)).to_pylist()
        signatures, nodes = np.frombuffer(b"".join(raw), "<u2").reshape(-1, VALUES), nodes[together]
        sizes, found = sizes[sizes > 1], []
        ends = np.cumsum(sizes)
        twos = ends[sizes == 2]
        close = (signatures[twos - 1] != signatures[twos - 2]).sum(1) <= ACCEPTED
        found += zip(nodes[twos - 2][close].tolist(), nodes[twos - 1][close].tolist(), strict=True)
        for end, size in zip(ends[sizes > 2], sizes[sizes > 2], strict=True):
            own = signatures[end - size:end]
            found += forest(nodes[end - size:end], lambda i, rest, own=own: (own[rest] != own[i]).sum(1) <= ACCEPTED)
        yield _links(found)


def shared_counts(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sizes of all pairwise intersections of the sets, as a matrix."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    rank = np.cumsum(times > 1) - 1
    common = times[column] > 1
    owner, column = owner[common], rank[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((n, n), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        block = np.zeros((n, int(column[b - 1]) - low + 1), np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        counts += block @ block.T
    return counts


def _true_links(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            sets = []
            for part in text_slices(table.to_batches(), "text"):
                shingles, bounds = shingle_sets(part.column("text"), words)
                sets += np.split(shingles, bounds[1:-1])
            task, nodes, found = table.column("task").to_numpy(), table.column("node").to_numpy(), []
            starts = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]]))
            for a, b in zip(starts, np.append(starts[1:], len(task)), strict=True):
                size = np.array([len(s) for s in sets[a:b]])
                shared = shared_counts(np.concatenate(sets[a:b]), np.concatenate([[0], np.cumsum(size)]))
                linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
                found += forest(nodes[a:b], lambda i, rest, linked=linked: linked[i, rest])
            yield _links(found)

    return confirm


def near_duplicates(docs: DataFrame, words: int = 3, percent: int = 85) -> DataFrame:
    """Group the rows of (doc_id, text) whose sets of word shingles have a Jaccard similarity of at least `percent` / 100.

    One row per row of `docs`: doc_id, n_shingles, component_id (the smallest doc_id that links reach, its own
    included). Words are separated by ASCII white space and compared with A-Z as a-z; a text of fewer than `words` words is
    one shingle. A text without words, or null, is linked with nothing. A row with a null doc_id takes part, and
    has a null component_id if its group has no other id; rows that repeat a doc_id are documents of their own.
    """
    rows = _grouped(docs, words, percent)
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    own = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(smallest, "component", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest doc_id, and every text without words.

    Columns stay as they are. Of rows that are equal in doc_id and text one is left; a null doc_id comes last.
    """
    rows = _grouped(docs, words, percent)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = (rows.where("component is not null").groupBy("component", "doc_id", "key").agg(F.count("*").alias("n"))
             .groupBy("component").agg(F.min_by(F.struct("doc_id", "key", "n"), order).alias("first")).select("first.*"))
    first = written(first.select(F.col("doc_id").alias("first_id"), F.col("key").alias("first_key"), "n"), "first_documents")
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", text_key(F.col("text")).alias("key"))

    def chosen(which: DataFrame) -> DataFrame:
        same = keyed["doc_id"].eqNullSafe(which["first_id"]) & (keyed["key"] == which["first_key"])
        return keyed.join(broadcast_if_small(which), same)

    single = chosen(first.where("n = 1")).select("row.*")
    repeated = chosen(first.where("n > 1")).dropDuplicates(["first_id", "first_key"]).select("row.*")
    wordless = docs.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^ \t-\r]"))
    return single.union(repeated).union(wordless)


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, key (of the text), n_shingles and component of every row; component is null for texts without words."""
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text", text_key(F.col("text")).alias("key"))
    id_type, pair = docs.schema["doc_id"].dataType.simpleString(), "struct<k1:bigint,k2:bigint>"
    rows = written(texts.mapInArrow(_sketch(words), f"doc_id {id_type}, key {pair}, n_shingles bigint, set1 bigint, "
                                                        "set2 bigint, signature binary"), "sketches")
    classes = written(
        rows.where("n_shingles > 0").groupBy("set1", "set2").agg(F.min(F.struct("key", "n_shingles", "signature")).alias("one"))
        .select(F.monotonically_increasing_id().alias("node"), "set1", "set2", "one.*"), "classes")
    members = written(_families(classes), "families")
    groups = connected_components(_confirmed(texts, members, words, percent))
    of_class = classes.join(groups, "node", "left").select("set1", "set2", F.coalesce("component", "node").alias("component"))
    return rows.join(of_class, ["set1", "set2"], "left").select("doc_id", "key", "n_shingles", "component")


def _families(classes: DataFrame) -> DataFrame:
    """Classes that may have near-duplicates, with the family that holds all their candidates."""
    keyed = classes.select("node", "signature").mapInArrow(_buckets, "key bigint, node bigint")
    shared = written(keyed.groupBy("key").count().where("count > 1"), "shared_buckets")  # most buckets hold one signature
    dealt = deal_pairs(keyed.join(shared, "key"), "key", "node", F.ceil(F.col("count") / BUCKET_BLOCK))
    found = (dealt.select("task", "node").join(classes.select("node", "signature"), "node")
             .repartition("task").sortWithinPartitions("task").mapInArrow(_near_signatures, "a bigint, b bigint"))
    families = connected_components(found).withColumnRenamed("component", "family")
    return families.join(classes, "node").select("node", "family", "key", "n_shingles")


def _confirmed(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """A spanning forest of the true links inside the families."""
    blocks = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / FAMILY_BLOCK), F.ceil(F.sum("n_shingles") / FAMILY_SHINGLES)).alias("blocks"))
    sized = members.join(blocks, "family").select("node", "family", "key", "blocks")
    one_each = (texts.select("key", "text").join(broadcast_if_small(written(sized, "sized_families")), "key")
                .groupBy("node", "family", "blocks").agg(F.first("text").alias("text")))
    return (deal_pairs(one_each, "family", "node", F.col("blocks")).select("task", "node", "text")
            .repartition("task").sortWithinPartitions("task").mapInArrow(_true_links(words, percent), "a bigint, b bigint"))
