"""Approximate nearest neighbour search by inner product, with one random-projection forest per shard.

Rows are hash-partitioned by id, so clusters and duplicate vectors cannot skew the shards. Shard size, and therefore
recall, is independent of corpus size. Queries are sent to every shard in blocks. Tasks read the shard files directly
from storage, so the index is never shuffled.

Index and query rows are dropped if the id or vector is null, or if the vector is empty, all zeros or contains a null
or non-finite value. Rows are deduplicated by id, keeping the vector that sorts first. Only vectors of the same
dimension are compared. Other columns are ignored.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    try_divide,
    xxhash64,
    zeroifnull,
)

from refinery import files
from refinery.llm import task_files
from refinery.llm.projection_forest import Forest, ForestSettings, top_k
from refinery.session import materialize

MANIFEST = "manifest"
SHARD_ROWS = 2**15
SHARD_VALUES = 2**22
SHARDS_PER_TASK = 64
QUERIES_PER_TASK = 1024


@dataclass(frozen=True)
class ForestIndex:
    """An index stored in a shared folder as one file per shard, plus a Parquet manifest that lists them."""

    spark: SparkSession
    folder: str

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        *,
        exact: bool = False,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return up to `k` nearest neighbours per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

        `score` is the double-precision inner product of the original vectors, with ties broken by ascending id. The
        row with the query's own id is excluded. `exact` runs a brute-force search, for use as a baseline. The result
        is empty if the index or the query set is empty.
        """
        if k < 1:
            raise ValueError("k must be positive")
        index_uri = task_files.folder_uri(self.spark, self.folder)
        shards = self.spark.read.parquet(f"{self.folder}/{MANIFEST}")
        queries = materialize(
            _deduplicate_by_id(_filter_valid_vectors(queries, id_col, vector_col))
        )
        n_groups = (
            shards.agg(zeroifnull(F.max("shard"))).first()[0] // SHARDS_PER_TASK + 1
        )
        n_blocks = queries.count() // QUERIES_PER_TASK + 1

        def search_shards(query_block: pa.Table, shard_group: pa.Table) -> pa.Table:
            query_ids = query_block["id"].to_numpy()
            vectors = _to_matrix(query_block["vector"]).astype(np.float64)
            ids = [np.empty(0, np.int64)] * len(query_block)
            scores = [np.empty(0)] * len(query_block)
            for name in shard_group["file"].to_pylist() if len(query_block) else ():
                with task_files.open_memory_mapped(index_uri, name) as file:
                    forest = Forest.load(io.BytesIO(file.read()))
                for row, (new_ids, new_scores) in enumerate(
                    forest.nearest_to_each(vectors, query_ids, k, exact)
                ):
                    ids[row], scores[row] = top_k(
                        np.append(ids[row], new_ids),
                        np.append(scores[row], new_scores),
                        k,
                    )
            return pa.table(
                {
                    "query_id": np.repeat(
                        query_ids, [len(neighbour_ids) for neighbour_ids in ids]
                    ),
                    "vec_id": pa.array(ids, pa.list_(pa.int64())).flatten(),
                    "score": pa.array(scores, pa.list_(pa.float64())).flatten(),
                }
            )

        query_blocks = queries.withColumns(
            {"block": _hash_bucket(n_blocks), "group": _explode_range(n_groups)}
        )
        shard_groups = shards.withColumns(
            {
                "block": _explode_range(n_blocks),
                "group": expr(f"shard div {SHARDS_PER_TASK}"),
            }
        )
        # Set the partition count explicitly: the input is small but compute-heavy, so its size is a poor guide.
        keys = ["block", "group", "width"]
        n_tasks = 4 * n_blocks * n_groups
        query_blocks, shard_groups = (
            df.repartition(n_tasks, *keys).groupBy(*keys)
            for df in (query_blocks, shard_groups)
        )
        candidates_df = query_blocks.cogroup(shard_groups).applyInArrow(
            search_shards, "query_id long, vec_id long, score double"
        )

        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def recall(self, queries: DataFrame, k: int = 20, **columns: str) -> float:
        """Return the recall@k of `search` against a brute-force search, or 1 if there are no true neighbours."""
        exact_df = self.search(queries, k, exact=True, **columns)
        approx_df = self.search(queries, k, **columns)
        joined_df = exact_df.drop("rank").join(
            approx_df.drop("score"), ["query_id", "vec_id"], "left"
        )
        return joined_df.agg(
            coalesce(try_divide(F.count("rank"), F.count("*")), lit(1.0))
        ).first()[0]


def build_index(
    vectors: DataFrame,
    folder: str,
    settings: ForestSettings = ForestSettings(),
    *,
    shard_rows: int = SHARD_ROWS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ForestIndex:
    """Build an index of `vectors` in `folder`, which must not already contain one.

    Each shard holds up to roughly `shard_rows` rows, or fewer if that would exceed `SHARD_VALUES` vector elements.
    The number of leaves to probe is calibrated per shard against brute force to reach the target recall.
    """
    spark = vectors.sparkSession
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds an index")
    files.make_folder(spark, folder)
    index_uri = task_files.folder_uri(spark, folder)

    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
    n_rows, n_values = valid_df.agg(
        F.count("*"), zeroifnull(F.sum(size("vector")))
    ).first()
    n_shards = max(
        math.ceil(n_rows / shard_rows), math.ceil(n_values / SHARD_VALUES), 1
    )

    def write_shard(rows: pa.Table) -> pa.Table:
        buffer = io.BytesIO()
        name = task_files.unique_file_name(
            f"forest-{rows['shard'][0].as_py():06d}", "npz"
        )
        Forest.grow(rows["id"].to_numpy(), _to_matrix(rows["vector"]), settings).save(
            buffer
        )
        with task_files.create(index_uri, name) as file:
            file.write(buffer.getbuffer())
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "width": rows["width"][:1],
                "file": [name],
                "n_rows": [len(rows)],
            }
        )

    sharded_df = (
        _deduplicate_by_id(valid_df)
        .withColumn("shard", _hash_bucket(n_shards))
        .repartition(4 * n_shards, "shard", "width")
    )
    schema = "shard long, width int, file string, n_rows long"
    shards = sharded_df.groupBy("shard", "width").applyInArrow(write_shard, schema)
    shards.repartition(1).write.parquet(f"{folder}/{MANIFEST}")
    return ForestIndex(spark, folder)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("width", size("vector"))
    )


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("id"), lit(n_buckets))


def _explode_range(count: int) -> Column:
    return expr(f"explode(sequence(0L, {count - 1}L))")


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1 if len(vectors) else 0)
    )
