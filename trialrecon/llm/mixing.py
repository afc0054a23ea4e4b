"""Mix sources to target sizes by balanced sampling of whole documents.

Every document of a source is wanted the same number of times, such as 1.3: once
for sure and once more with a probability of 0.3. The cube method moves these
probabilities to 0 or 1 along directions that change neither the source's number
of documents nor its number of words. Three open documents always have such a
direction, so a stream of documents leaves at most two of them open. Chunks of
documents are settled in parallel, and what they leave open is settled together
in further passes. Of the one or two documents that a source has open in the
end, the mix takes a part.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trialrecon.session import run_dir
from trialrecon.sources.tables import read_table

WEIGHTS = (3, 1, 2)
#: Size of the mix, and the most that it takes of one source, both as multiples of what is there.
SHARE, MOST = 1.5, 2
#: Documents settled by one stream, and chunks whose open documents meet in the next pass.
CHUNK, FAN_IN = 200_000, 256

WORD = r"[^\x20\x09-\x0D]+"
#: A chance this close to 0 or 1 is taken for it.
ALMOST = 1e-9
COLUMNS = ("chunk", "source", "doc_id", "size", "source_size", "target", "sure", "chance", "toss")
SIZE, CHANCE, TOSS = (COLUMNS.index(name) for name in ("size", "chance", "toss"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes`` (source, size).

    Sources in code point order, null last, take the weights in turn. A source
    stops at ``most`` times its size; the others share what is left by weight.
    Only one row for each source is sorted in one task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).alias("weight"),
    )
    # Sources fill up in this order, so those before a row are full when it is reached.
    full = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    most_of = F.col("source_size") * F.lit(float(most))
    left = F.sum("source_size").over(everything) * share - F.sum(most_of).over(full) + most_of
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(full) + F.col("weight")
    level = F.max(F.when(F.col("level") * F.col("weight") <= most_of, F.col("level"))).over(everything)
    return sources.withColumn("level", left / weight_left).select(
        "source", "source_size", F.least(most_of, level * F.col("weight")).alias("target")
    )


def _settle(units: list[list], toss: float) -> None:
    """Move the chances of three ``units`` until one is 0 or 1; the sums of chances and of words stay.

    Which of the two ways they move is drawn so that no chance changes on average.
    """
    x, y, z = (unit[SIZE] for unit in units)
    ways = (1, -1, 0) if x == y == z else (z - y, x - z, y - x)
    moved = [(unit, way) for unit, way in zip(units, ways, strict=True) if way]
    up = min(((1 - unit[CHANCE]) if way > 0 else unit[CHANCE]) / abs(way) for unit, way in moved)
    down = min((unit[CHANCE] if way > 0 else (1 - unit[CHANCE])) / abs(way) for unit, way in moved)
    step = up if toss * (up + down) < down else -down
    for unit, way in moved:
        chance = unit[CHANCE] + step * way
        unit[CHANCE] = float(round(chance)) if abs(chance - round(chance)) < ALMOST else chance


def _flight(rows: DataFrame) -> DataFrame:
    """``rows`` with ``chance`` moved to 0 or 1, but for at most two documents of each chunk and source.

    Long documents come first, so that those left open are short.
    """
    rows = rows.select(*COLUMNS)
    ordered = rows.repartition("chunk").sortWithinPartitions("chunk", "source", F.desc("size"), "toss", "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, waiting, schema = None, [], None
        for batch in batches:
            schema, done = batch.schema, []
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if row[:2] != group:
                    done += waiting
                    group, waiting = row[:2], []
                waiting.append(list(row))
                if len(waiting) == 3 and 0 < row[CHANCE] < 1:
                    _settle(waiting, row[TOSS])
                done += [unit for unit in waiting if unit[CHANCE] in (0, 1)]
                waiting = [unit for unit in waiting if unit[CHANCE] not in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array([u[i] for u in done], f.type) for i, f in enumerate(schema)], schema=schema)
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array([u[i] for u in waiting], f.type) for i, f in enumerate(schema)], schema=schema)

    return ordered.mapInArrow(run, rows.schema)


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """How often each of ``documents`` (doc_id, text, source) goes into the mix.

    Returns ``doc_id, source, size`` (words), ``source_size, target, copies`` and
    ``taken`` (words). ``copies`` is whole but for two documents at most of each
    source. Null and empty texts have no words and are not taken. Repeated rows are
    documents of their own; other columns are ignored. The result depends on the
    rows alone, not on their order or partitions.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "mixing")
    documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    source_targets(sizes, weights, share, most).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")

    chunks = sizes.count() // CHUNK + 1
    key = F.xxhash64("doc_id", "size")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    named = targets.withColumnRenamed("source", "name")
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.floor(wanted).alias("sure"),
        F.when(F.col("size") > 0, wanted - F.floor(wanted)).otherwise(0.0).alias("chance"),
        F.pmod(key, F.lit(chunks)).alias("chunk"),
        (F.pmod(F.xxhash64(key), F.lit(1 << 53)) / F.lit(float(1 << 53))).alias("toss"),
    )
    whole, level = [], 0
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    while True:
        _flight(rows).write.parquet(f"{folder}/{level}")
        rows = spark.read.parquet(f"{folder}/{level}")
        if chunks == 1:
            break
        whole.append(rows.where(~is_open))
        chunks = -(-chunks // FAN_IN)
        rows = rows.where(is_open).withColumn("chunk", F.pmod("chunk", F.lit(chunks)))
        level += 1
    for settled in whole:
        rows = rows.union(settled)
    copies = F.col("sure") + F.col("chance")
    return rows.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), F.round(copies * F.col("size")).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a training mix takes of every document, so that each source comes to its target."""
    mixed = mix_documents(read_table(spark, tables_dir, "documents", "doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
