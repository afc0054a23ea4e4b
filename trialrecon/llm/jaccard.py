"""Near-duplicate documents by Jaccard similarity of their word n-grams, with a token-group matrix.

Documents are partitioned into groups of similar ones. For each group the union
of its members' tokens is kept; how much of a document's tokens that union holds
bounds the overlap with every member, and only groups whose bound suffices are
opened. Links are always checked on whole sets of n-grams.

The matrix holds sketches: the ``SKETCH`` smallest hashes of a set. Two sets
with a similarity of 0.75 share half of them but for a chance below 1e-8; sets
of up to ``SKETCH`` n-grams are held whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trialrecon.llm.arrays import LOWER, RangeHash, mix, word_bounds
from trialrecon.llm.blocks import Block, Corpus, in_key_order
from trialrecon.llm.components import components
from trialrecon.session import run_dir
from trialrecon.sources.tables import read_table

WORDS = 5
SKETCH = 192
PERCENT = 75
#: Sets in a group, about, and queries that are held against one at a time.
GROUP = 32
QUERIES = 128
_STEPS = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text in ascending order, one text after another, and where each text's begin."""
    starts, ends, row = word_bounds(block.data, block.offsets)
    words = RangeHash(LOWER[block.data])(starts, ends)
    count = np.bincount(row, minlength=len(block.ids))
    n = max(0, len(words) - WORDS + 1)
    found = np.zeros(n, np.uint64)
    for i, step in enumerate(_STEPS):
        found += words[i : i + n] * step
    whole = row[:n] == row[WORDS - 1 :][:n] if n else np.zeros(0, bool)
    rows, keys = [row[:n][whole]], [mix(found[whole])]
    first = np.cumsum(count) - count
    for i in np.flatnonzero((count > 0) & (count < WORDS)):
        short = words[first[i] : first[i] + count[i]]
        rows.append(np.array([i]))
        keys.append(mix(np.array([(short * _STEPS[: len(short)]).sum() + np.uint64(len(short))], np.uint64)))
    rows, keys = np.concatenate(rows), np.concatenate(keys)
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (np.diff(rows) != 0) | (keys[1:] != keys[:-1])
    rows, keys = rows[new], keys[new]
    return keys, np.searchsorted(rows, np.arange(len(block.ids) + 1))


def _sketches(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the smallest n-grams of every text, and the text of each."""
    sizes = np.minimum(np.diff(offsets), SKETCH)
    row = np.repeat(np.arange(len(sizes)), sizes)
    return offsets[row] + np.arange(sizes.sum()) - (np.cumsum(sizes) - sizes)[row], row


def _rarest(sizes: np.ndarray) -> np.ndarray:
    """How many tokens of a set's sketch may be missing in a similar set's sketch.

    A quarter, where a partner's sketch is its whole set too. A larger partner
    lacks some more by chance, so six deviations are added; half at most.
    """
    cut = np.maximum(sizes - SKETCH * PERCENT // 100, 0)
    return np.minimum(sizes // 4 + cut + np.ceil(6 * np.sqrt(cut)).astype(np.int64), np.minimum(sizes, SKETCH) // 2)


def _certain(sizes: np.ndarray) -> np.ndarray:
    """How many of a set's smallest tokens stand in the sketch of every similar set that holds them.

    All, where no partner is larger than a sketch. The sketch of a larger one
    ends earlier, by a quarter at most but for chance, so six deviations are added.
    """
    cut = np.clip(sizes - SKETCH * PERCENT // 100, 0, SKETCH * (100 - PERCENT) // 100)
    return np.minimum(sizes, SKETCH) - cut - np.ceil(6 * np.sqrt(cut)).astype(np.int64)


def _names(keys: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers for each text's set, the same for equal sets alone."""
    sums = []
    for step in _STEPS[:2]:
        total = np.zeros(len(keys) + 1, np.uint64)
        np.cumsum(mix(keys ^ step), out=total[1:])
        sums.append(mix(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(np.uint64)))
    return sums[0], sums[1]


def _sets(documents: DataFrame, folder: str) -> DataFrame:
    """One row for each document: size and key of its set.

    Sets that can have a partner also come with their n-grams, sketch and rare
    tokens, once for each block of documents.
    """
    corpus = Corpus(documents, "jaccard")
    shards, id_type = corpus.shards, to_arrow_type(documents.schema["doc_id"].dataType)

    def sketch(block: Block, _: list) -> tuple[np.ndarray, np.ndarray]:
        keys, offsets = shingles(block)
        return np.unique(np.concatenate([keys[_sketches(offsets)[0]], _names(keys, offsets)[0]]), return_counts=True)

    corpus.ask(sketch)

    def rows(block: Block, answers: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys, offsets = shingles(block)
        place, row = _sketches(offsets)
        tokens, names = keys[place], _names(keys, offsets)
        distinct, which = np.unique(np.concatenate([tokens, names[0]]), return_inverse=True)
        often = in_key_order(distinct, answers[0], shards)[which]
        often, copies = often[: len(tokens)], often[len(tokens) :][row]
        # Two sketches that share enough tokens share one of the rarest of either.
        order = np.lexsort((tokens, often, row))
        sizes = np.bincount(row, minlength=len(block.ids))
        rank = np.arange(len(order)) - (np.cumsum(sizes) - sizes)[row]
        # A token that is no more frequent than the set itself occurs in no other set.
        rare = order[(rank <= _rarest(np.diff(offsets))[row]) & (often[order] > copies)]
        cuts = np.searchsorted(row[rare], np.arange(len(block.ids) + 1))
        certain = place - offsets[row] < _certain(np.diff(offsets))[row]
        first = np.zeros(len(block.ids), bool)
        first[np.unique(names[0], return_index=True)[1]] = True
        told = first & (np.diff(cuts) > 0)
        sets = [keys[a:b] if t else None for a, b, t in zip(offsets, offsets[1:], told, strict=False)]
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(block.ids, id_type),
                pa.array(np.diff(offsets), pa.int64()),
                pa.array([x.tobytes() for x in np.stack(names, 1)], pa.binary()),
                pa.array([None if s is None else s.view(np.int64) for s in sets], longs),
                pa.array([None if s is None else s[:SKETCH].astype(np.uint32).view(np.int32) for s in sets], pa.list_(pa.int32())),
                pa.array([tokens[rare[a:b]].view(np.int64) if t else None for a, b, t in zip(cuts, cuts[1:], told, strict=False)], longs),
                pa.array(np.bincount(row, (often <= copies) & certain, len(block.ids)).astype(np.int64)),
            ],
            ["doc_id", "size", "key", "grams", "sketch", "rare", "own"],
        )

    schema = f"doc_id {corpus.id_type}, size long, key binary, grams array<long>, sketch array<int>, rare array<long>, own long"
    corpus.map(rows, schema).write.parquet(f"{folder}/sets")
    return documents.sparkSession.read.parquet(f"{folder}/sets")


def _held(sets: pa.StructArray, union: np.ndarray) -> np.ndarray:
    """A row for each set, with 1 for every number of ``union`` that its sketch holds."""
    sketches = sets.field("sketch")
    tokens = sketches.flatten().to_numpy()
    row = np.repeat(np.arange(len(sets)), sketches.value_lengths().to_numpy())
    place = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
    found = union[place] == tokens
    held = np.zeros((len(sets), len(union)), np.float32)
    held[row[found], place[found]] = 1
    return held


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Queries and members that may link, from groups whose token union holds enough of a query.

    Where both sketches are whole, what they share settles it but for one n-gram,
    as two may have the same 32 bits. Larger sets share half of their sketches.
    """
    for batch in batches:
        for queries, members in zip(batch.column("queries"), batch.column("members"), strict=True):
            queries, members = queries.values, members.values
            union = np.unique(members.field("sketch").flatten().to_numpy())
            held = _held(queries, union)
            chosen = np.flatnonzero((held.sum(1) + 1) * 2 >= queries.field("sketch").value_lengths().to_numpy())
            queries = queries.take(pa.array(chosen))
            both = held[chosen] @ _held(members, union).T + 1
            a, a_shared, b, b_shared = (x.field(c).to_numpy() for x in (queries, members) for c in ("size", "shared"))
            total, larger = a[:, None] + b, np.maximum(a[:, None], b)
            most = np.minimum(np.minimum(a, a_shared)[:, None], np.minimum(b, b_shared))
            near = np.where(larger <= SKETCH, both * 100 >= (total - both) * PERCENT, both * 2 >= SKETCH)
            near &= most * 100 >= (total - most) * PERCENT
            i, j = (pa.array(x) for x in np.nonzero(near))
            found = pa.RecordBatch.from_arrays(
                [x.field(c).take(at) for x, at in ((queries, i), (members, j)) for c in ("key", "component")], ["a", "a_component", "b", "b_component"]
            )
            yield found.filter(pc.not_equal(found["a_component"], found["b_component"])).select(["a", "b"])


def _candidates(met: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) that may link, of a set ``key`` and a member of the group ``other`` that it met.

    A group goes to a task with some of its queries at a time, however many it has.
    """
    slices = met.groupBy("other").agg(F.ceil(F.count("*") / QUERIES).alias("slices"))
    whole = members.join(sets.select("key", "sketch"), "key")
    row = F.struct("key", "size", "shared", "component", "sketch")
    groups = whole.withColumnRenamed("group", "other").join(slices, "other").groupBy("other").agg(F.collect_list(row).alias("members"))
    queries = met.join(slices, "other").withColumn("slice", F.pmod(F.xxhash64("key"), "slices")).join(whole.drop("group"), "key")
    queries = queries.groupBy("other", "slice").agg(F.collect_list(row).alias("queries"))
    return queries.join(groups, "other").select("queries", "members").mapInArrow(_opened, "a binary, b binary")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of set keys whose similarity is high enough, checked on the whole sets."""

    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("key").alias(side), F.col("grams").alias(f"{side}_grams")), side)
    both, sizes = F.size(F.array_intersect("a_grams", "b_grams")), F.size("a_grams") + F.size("b_grams")
    # The same as 100 * both >= PERCENT * (sizes - both), with the sets compared once.
    return pairs.where(both * (100 + PERCENT) >= sizes * PERCENT).select("a", "b")


def _reachable() -> Column:
    """Whether two sets can be similar enough, from their sizes and how much of each any other set shares."""
    both = F.least("shared", "b_shared")
    return both * 100 >= (F.col("size") + F.col("b_size") - both) * PERCENT


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` (doc_id, text) with ``n_shingles`` and ``component_id``.

    Documents link when 100 times the n-grams they share reach 75 times those
    that either has; a component is what links reach, named by its smallest
    doc_id. Equal sets are compared once. Texts without words link with nothing.
    Null ids and repeated rows are allowed; other columns are ignored.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near-duplicates")
    rows = _sets(documents, folder)
    # Bucketed by key, so that the joins below shuffle pairs of keys and not the sets.
    table, buckets = f"word_sets_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.where("grams IS NOT NULL")
        .repartition(buckets, "key")
        .groupBy("key")
        .agg(*[F.first(c).alias(c) for c in ("size", "sketch", "rare", "grams", "own")])
        .write.bucketBy(buckets, "key")
        .sortBy("key")
        .option("path", f"{folder}/distinct")
        .format("parquet")
        .saveAsTable(table)
    )
    sets = spark.table(table)

    # Every set against the head of each of its rare tokens: the set with the fewest tokens of its own.
    # Of a text and its altered copies that is the text itself, to which they all are closest.
    tokens = sets.select("key", F.explode("rare").alias("token"))
    central = sets.select(F.struct("own", "key").alias("head"), F.explode("rare").alias("token"))
    heads = central.groupBy("token").agg(F.min("head").alias("head"))
    pairs = tokens.join(heads, "token").select(F.col("key").alias("a"), F.col("head.key").alias("b"), "head.own").distinct()
    pairs.write.parquet(f"{folder}/heads")
    pairs = spark.read.parquet(f"{folder}/heads")
    single = sets.select("key", "size", (F.col("size") - F.col("own")).alias("shared"), F.col("key").alias("component"), F.xxhash64("key").alias("group"))
    _linked(_candidates(pairs.where("a != b").select(F.col("a").alias("key"), F.xxhash64("b").alias("other")), single, sets), sets).write.parquet(f"{folder}/head-links")
    links = spark.read.parquet(f"{folder}/head-links")
    labels = components(links, f"{folder}/head-components").withColumnRenamed("node", "key")

    # Groups of similar sets: those linked so far, or else with the same head,
    # some GROUP of nearly one size at a time.
    near = pairs.groupBy(F.col("a").alias("key")).agg(F.min(F.struct("own", "b"))["b"].alias("head")).join(labels, "key", "left")
    near = near.join(single.select("key", "size", "shared"), "key").select(
        "key",
        "size",
        "shared",
        F.coalesce("component", "key").alias("component"),
        F.xxhash64(F.coalesce("component", "head"), F.col("component").isNull(), F.floor(F.log("size") * 50)).alias("near"),
    )
    parts = near.groupBy("near").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    number = F.pmod(F.xxhash64("key"), "parts")
    near.join(parts, "near").select(
        "key", "size", "shared", "component", F.xxhash64("near", number).alias("group")
    ).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    # The matrix says which groups hold a token. Groups meet that share a rare token,
    # and then those sets of the one that the sizes and components of the other allow.
    traits = (F.min("component").alias("least"), F.max("component").alias("most"), F.min("size").alias("size"), F.max("shared").alias("shared"))
    matrix = tokens.join(members, "key").groupBy("token", "group").agg(*traits)

    def others(groups: DataFrame) -> DataFrame:
        return groups.withColumnsRenamed({"group": "other", **{c: f"b_{c}" for c in ("least", "most", "size", "shared")}})

    joined = (F.col("least") == F.col("most")) & (F.col("least") == F.col("b_least")) & (F.col("most") == F.col("b_most"))
    shared = matrix.join(others(matrix), "token").where((F.col("group") <= F.col("other")) & ~joined & _reachable())
    apart = (F.col("component") != F.col("b_least")) | (F.col("component") != F.col("b_most"))
    met = shared.select("group", "other").distinct().join(members, "group").join(others(members.groupBy("group").agg(*traits)), "other")
    met = met.where(apart & _reachable()).select("key", "other")
    met.write.parquet(f"{folder}/met")
    _linked(_candidates(spark.read.parquet(f"{folder}/met"), members, sets), sets).write.parquet(f"{folder}/cross-links")
    labels = components(links.union(spark.read.parquet(f"{folder}/cross-links")), f"{folder}/components")

    names = rows.where("size > 0").groupBy("key").agg(F.min("doc_id").alias("lowest"))
    names = names.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    lowest = names.groupBy("component").agg(F.min("lowest").alias("component_id"))
    names = names.join(lowest, "component").select("key", "component_id")
    return rows.select("doc_id", "size", "key").join(names, "key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are near copies of each other, directly or through others."""
    return near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"))
