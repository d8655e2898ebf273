"""Linking vectors of high cosine similarity by spherical-cap filters.

Filter directions form a product code: a vector's dimensions are cut into four
blocks, each with a codebook of random unit vectors, and every choice of one
codeword per block is a direction. A vector is decoded to the list of all
directions that it exceeds a threshold with, best blocks first, without going
through the whole code. Vectors of one direction are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm import arrays
from hoopline.llm.blocks import block_count, meetings
from hoopline.llm.components import connected_components
from hoopline.sources.storage import checkpointed

_BLOCKS = 4
#: Directions that two vectors just similar enough share on average. Of such
#: pairs, fewer than five in a thousand then share none, up to ten million vectors.
SHARED_FILTERS = 27
#: Vectors compared with each other in one task; larger groups take several.
BLOCK = 1000


def link_similar_vectors(vectors: DataFrame, similarity: float = 0.95, seed: int = 5) -> DataFrame:
    """Links between vectors whose cosine is ``similarity`` or more.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns per row ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    id that links reach, its own included) and ``kept`` (whether that is its
    own). Every link is checked in double precision, so none is wrong; of
    those near ``similarity``, fewer than five in a thousand are missed, at any
    size up to ten million vectors. Null, empty and zero vectors, and those with
    null or non-finite parts, have no links; vectors of different length are
    not linked. Rows that share an id and a vector count as one vector.
    """
    # Single-precision vectors stay so until they are compared, which halves what is shuffled.
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    clean = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding"))
        .where("vec_id is not null and size(embedding) > 0")
        .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
        .where(F.exists("embedding", lambda x: x != 0))
        .withColumn("content", F.xxhash64("embedding", F.size("embedding")))
    )
    # Equal vectors are compared once, through the first of them.
    members = checkpointed(clean.select("vec_id", "content").distinct())
    firsts = members.groupBy("content").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = checkpointed(clean.join(firsts, "content").where("vec_id = first").dropDuplicates(["vec_id", "content"]).select("vec_id", "copies", "embedding"))
    links = checkpointed(_links(distinct, similarity, seed))
    copies = distinct.select("vec_id", "copies")
    degrees = (
        links.union(links.select("b", "a"))
        .join(copies.withColumnRenamed("vec_id", "b"), "b")
        .groupBy(F.col("a").alias("first"))
        .agg(F.sum("copies").alias("others"))
    )
    pairs = members.join(firsts, "content").select("vec_id", "first", "copies")
    linked = pairs.join(degrees, "first", "left").groupBy("vec_id").agg(F.max(F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    components = connected_components(links.union(pairs.select("vec_id", "first")))
    own = F.coalesce("component", "vec_id")
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"))
        .join(linked, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), (own == F.col("vec_id")).alias("kept"))
    )


def _links(distinct: DataFrame, similarity: float, seed: int) -> DataFrame:
    codewords = codewords_for(distinct.count())
    filters = filters_for(codewords**_BLOCKS, similarity)
    caught = checkpointed(distinct.select("vec_id", "embedding").mapInArrow(_decoder(codewords, filters, seed), "vec_id long, direction long"))
    shared = caught.groupBy("direction").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return (
        caught.join(shared, "direction")
        .select("vec_id", F.explode(meetings(F.col("direction"), F.col("vec_id"), block_count(F.col("rows"), BLOCK))).alias("meeting"))
        .join(distinct.select("vec_id", "embedding"), "vec_id")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(_comparer(similarity), "a long, b long")
        .distinct()
    )


def codewords_for(vectors: int) -> int:
    """Codewords a block. Directions grow with the vectors, so that an average
    one catches a few at every size."""
    return max(4, int(np.ceil((20 * max(1, vectors)) ** (1 / _BLOCKS))))


def filters_for(directions: int, similarity: float) -> int:
    """How many of ``directions`` each vector needs, so that two vectors of
    cosine ``similarity`` share ``SHARED_FILTERS`` on average.

    The more directions there are, the higher the threshold, and the fewer of
    a vector's directions its neighbours exceed it with too.
    """
    normal, spread = NormalDist(), max(1e-9, 1 - similarity**2) ** 0.5
    filters = float(SHARED_FILTERS)
    while filters < directions / 2:
        share = filters / directions
        threshold = normal.inv_cdf(1 - share)
        scores = [normal.inv_cdf(1 - share * (i + 0.5) / 50) for i in range(50)]
        if filters * sum(normal.cdf((similarity * x - threshold) / spread) for x in scores) / 50 >= SHARED_FILTERS:
            return int(np.ceil(filters))
        filters *= 1.05
    return directions


def _unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors padded with zeros to equal length, and their lengths."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), int(sizes.max())))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)  # keeps squares in range
    return out / np.linalg.norm(out, axis=1, keepdims=True), sizes


def decode(parts: list[np.ndarray], threshold: float, least: int) -> np.ndarray:
    """Numbers of the directions whose four scores in ``parts`` sum to
    ``threshold`` or more; the threshold sinks until there are ``least``."""
    left, right = (parts[0][:, None] + parts[1]).ravel(), (parts[2][:, None] + parts[3]).ravel()
    while True:
        a, b = np.flatnonzero(left >= threshold - right.max()), np.flatnonzero(right >= threshold - left.max())
        i, j = np.nonzero(left[a][:, None] + right[b] >= threshold)
        if len(i) >= min(least, len(left) * len(right)):
            return a[i] * len(right) + b[j]
        threshold -= 0.02


def vector_directions(vector: np.ndarray, codes: list[np.ndarray], filters: int) -> np.ndarray:
    """The directions of a unit vector, ``filters`` at least."""
    ends = np.cumsum([0, *(book.shape[1] for book in codes)])
    parts = [book @ vector[a:b] for book, a, b in zip(codes, ends, ends[1:])]
    share = min(0.5, filters / len(codes[0]) ** _BLOCKS)
    return decode(parts, NormalDist().inv_cdf(1 - share) * (_BLOCKS / len(vector)) ** 0.5, filters)


def codebooks(codewords: int, size: int, seed: int) -> list[np.ndarray]:
    """Random unit vectors for each block of vectors of ``size`` parts."""
    random = np.random.default_rng([seed, size])
    books = [random.standard_normal((codewords, len(x))) for x in np.array_split(np.arange(size), _BLOCKS)]
    return [x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9) for x in books]


def _decoder(codewords: int, filters: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, sizes = _unit_vectors(batch.column("embedding"))
            directions = []
            for vector, size in zip(vectors, sizes.tolist()):
                if size not in codes:
                    codes[size] = codebooks(codewords, size, seed)
                directions.append(vector_directions(vector[:size], codes[size], filters))
            counts = [len(x) for x in directions]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("vec_id").to_numpy(), counts)), pa.array(np.concatenate(directions) * 4096 + np.repeat(sizes % 4096, counts))],
                names=["vec_id", "direction"],
            )

    return run


def _comparer(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in arrays.whole_groups(batches, "meeting", 4000):
            ids, meeting = table["vec_id"].to_numpy(), table["meeting"].to_numpy()
            vectors, sizes = _unit_vectors(table["embedding"].combine_chunks())
            found = []
            borders = [0, *(np.flatnonzero(meeting[1:] != meeting[:-1]) + 1), len(ids)]
            for a, b in zip(borders, borders[1:]):
                i, j = np.nonzero(np.triu(vectors[a:b] @ vectors[a:b].T >= similarity, 1))
                found.append(np.stack([i + a, j + a]))
            i, j = np.concatenate(found, axis=1)
            same = sizes[i] == sizes[j]
            # One number a pair, as numbers sort many times faster than pairs do.
            nodes, place = np.unique(ids, return_inverse=True)
            i, j = place[i[same]], place[j[same]]
            pairs = np.sort(np.minimum(i, j) * len(nodes) + np.maximum(i, j))
            low, high = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[low]), pa.array(nodes[high])], names=["a", "b"])

    return compare


def linked_embeddings(spark, data_dir: str) -> DataFrame:
    """Links, component and survivor of every row of ``embeddings``."""
    return link_similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
