"""Nearest neighbours by inner product, over randomly rotated one-bit codes.

After a random rotation, a vector's signs say much about its direction. The index
keeps them as packed bits, with the vector's length and how far its direction lies from
that of its signs. From these an inner product is estimated, with an error that is
known in scale. The best estimates are computed exactly; their k-th score is a bar, and
only vectors whose estimate plus error reaches it are computed exactly as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.vectors import main_dimensions, matrix, usable

#: Vectors and queries that meet in one task.
VECTOR_BLOCK = 20_000
QUERY_BLOCK = 5_000
#: Vectors compared exactly at first, for each neighbour that is asked for.
FIRST_RATED = 25
#: Queries whose estimates are held at once.
STEP_QUERIES = 128


def rotation(dimensions: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


def one_bit_codes(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, length, and inner product of each direction with that of its signs."""
    turned = vectors @ turn
    length = np.linalg.norm(vectors, axis=1)
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / length / np.sqrt(vectors.shape[1])


def kth_best(scores: np.ndarray, k: int) -> float:
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


def nearest_in_block(
    ids: np.ndarray, vectors: np.ndarray, codes: tuple[np.ndarray, np.ndarray, np.ndarray], query_ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, k: int, sigmas: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id, and the ids and scores of the ``k`` best vectors."""
    bits, length, fit = codes
    dimensions = vectors.shape[1]
    signs = np.unpackbits(bits, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    scale = length / (fit * np.sqrt(dimensions))
    # The part of the signs' direction that is not the vector's points anywhere.
    spread = sigmas * length * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(dimensions - 1, 1))
    for start in range(0, len(queries), STEP_QUERIES):
        part = queries[start : start + STEP_QUERIES]
        estimates = (part @ turn).astype(np.float32) @ signs.T * scale
        for query_id, query, estimate in zip(query_ids[start:], part, estimates):
            others = ids != query_id
            estimate[~others] = -np.inf
            # Exact scores of the most promising vectors set the bar: k of them reach it.
            first = FIRST_RATED * k
            sure = np.argpartition(-estimate, first - 1)[:first] if len(ids) > first else np.arange(len(ids))
            sure = sure[others[sure]]
            bar = kth_best(vectors[sure] @ query, k)
            near = np.flatnonzero((estimate + spread * np.linalg.norm(query) >= bar) & others)
            # Products of whole matrices are fast, but may differ in their last bits between equal
            # vectors; those that can be among the k best are worked out one by one.
            products = vectors[near] @ query
            near = near[products >= kth_best(products, k) - 1e-9 * np.linalg.norm(query) * length.max()]
            scores = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:k]
            yield query_id, ids[near[best]], scores[best]


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, sigmas: float = 3.5, seed: int = 7
) -> DataFrame:
    """Rows (query_id, rank, ``id_col``, score): for the rows where ``is_query`` holds, the ``k``
    rows with another id and the largest inner products, nearest first, ties to the smaller id.

    Scores are exact, in double precision. ``sigmas`` sets how many standard deviations of
    the estimate's error are allowed for. Vectors that are null, zero, of another length
    than most, or hold null or non-finite components take no part. Rows and queries meet
    in blocks of bounded size. An empty table gives an empty result.
    """
    dimensions = main_dimensions(vectors, vector_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")).where("id is not null").where(usable(F.col("v"), dimensions))
    total, asking = rows.agg(F.count("*"), F.coalesce(F.sum(F.col("asks").cast("long")), F.lit(0))).first()
    vector_blocks, query_blocks = total // VECTOR_BLOCK + 1, asking // QUERY_BLOCK + 1
    turn = rotation(max(dimensions, 1), seed)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                bits, length, fit = one_bit_codes(matrix(batch["v"], dimensions), turn)
                yield batch.assign(bits=[b.tobytes() for b in bits], length=length, fit=fit)

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asked = block["role"].to_numpy() == 1
        data, queries = block[~asked], block[asked]
        found = []
        if len(data) and len(queries):
            bits = np.frombuffer(b"".join(data["bits"]), np.uint8).reshape(len(data), -1)
            codes = bits, data["length"].to_numpy(), data["fit"].to_numpy()
            found = [
                pd.DataFrame({"query_id": q, "id": ids, "score": scores})
                for q, ids, scores in nearest_in_block(data["id"].to_numpy(), matrix(data["v"], dimensions), codes, queries["id"].to_numpy(), matrix(queries["v"], dimensions), turn, k, sigmas)
            ]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    indexed = rows.withColumn("v", F.col("v").cast("array<double>")).mapInPandas(index, "id long, v array<double>, asks boolean, bits binary, length double, fit double")
    own_block, own_queries = F.pmod(F.xxhash64("id"), F.lit(vector_blocks)), F.pmod(F.xxhash64("id"), F.lit(query_blocks))
    all_blocks, all_queries = (F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>")) for n in (vector_blocks, query_blocks))
    data = indexed.select("*", F.lit(0).alias("role"), own_block.alias("block"), all_queries.alias("query_block"))
    asks = indexed.where("asks").select("*", F.lit(1).alias("role"), all_blocks.alias("block"), own_queries.alias("query_block"))
    best = data.unionByName(asks).groupBy("block", "query_block").applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
