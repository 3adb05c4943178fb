"""Link near-equal vectors through hierarchical navigable small-world graphs.

Vectors are dealt into shards of bounded size, and each shard gets a graph: every
layer links its vectors with diverse near neighbours, and each higher layer
holds fewer of them. All vectors are searched in every shard's graph, many side by
side: a search goes down the layers and then follows links from the best vectors
in its beam. If a beam is filled with links it is widened; and each search
audits a sample of its queries against all vectors of the shard and widens all
beams until the audit finds no more than a hundredth of the links missing. Links
are verified by cosine in double precision, and linked vectors are united.

Equal vectors are searched once and counted as often as they occur. Pairs are
counted inside the tasks and never written out.

Defined cases: vectors that are null, zero or hold null or non-finite
components link with nothing, as do vectors of different lengths; an empty
table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.llm.components import connected_components, local_roots
from cellarlens.llm.runtime import ship_package, stored

COSINE = 0.95
SHARD = 8192
DEGREE = 16
BEAM = 48
SIDE_BY_SIDE = 512
AUDITED = 64
RECALL = 0.99


class Graph:
    """A navigable small-world graph in layers over unit vectors. Layer 0 holds
    all of them, and each layer the first few of the one below."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        graph = cls(vectors, [])
        sizes = [len(vectors)]
        while sizes[-1] > 4 * DEGREE:
            sizes.append(sizes[-1] // DEGREE)
        for size in reversed(sizes):
            graph.layers.insert(0, np.full((size, 2 * DEGREE), -1, np.int32))
            done = 0
            while done < size:
                batch = np.arange(done, min(size, done + max(4 * DEGREE, min(done, SIDE_BY_SIDE))))
                graph._insert(batch, done)
                done = int(batch[-1]) + 1
        return graph

    def _insert(self, batch: np.ndarray, done: int) -> None:
        """Link new vectors with earlier ones and with each other."""
        links = self.layers[0]
        own = self.vectors[batch] @ self.vectors[batch].T
        np.fill_diagonal(own, -2)
        peers = np.argsort(-own, 1)[:, :2 * DEGREE]
        near = batch[peers]
        if done:
            near = np.concatenate([near, self.search(self.vectors[batch], BEAM, done)[0]], 1)
        chosen = self._diverse(batch, near, DEGREE)
        links[batch, :DEGREE] = chosen
        source, target = np.repeat(batch, DEGREE), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((source, target))
        source, target = source[order], target[order]
        first = np.searchsorted(target, target)
        place = np.arange(len(target)) - first
        touched, row = np.unique(target, return_inverse=True)
        back = np.full((len(touched), int(place.max(initial=-1)) + 1), -1, np.int32)
        back[row, place] = source
        for part in range(0, len(touched), SIDE_BY_SIDE):
            rows = slice(part, part + SIDE_BY_SIDE)
            both = np.concatenate([links[touched[rows]], back[rows]], 1)
            links[touched[rows]] = self._diverse(touched[rows], both, 2 * DEGREE)

    def _diverse(self, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of the ``near`` ids for each node, the nearest first,
        without those nearer to a chosen one than to the node; free places are
        then filled with the nearest of the others."""
        near = np.sort(near, 1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[near == nodes[:, None]] = -1
        alike = np.einsum("nkd,nd->nk", self.vectors[near], self.vectors[nodes])
        alike[near < 0] = -2
        order = np.argsort(-alike, 1)[:, :4 * DEGREE]
        near, alike = np.take_along_axis(near, order, 1), np.take_along_axis(alike, order, 1)
        among = np.matmul(self.vectors[near], self.vectors[near].transpose(0, 2, 1))
        taken = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            hidden = (taken[:, :k] & (among[:, k, :k] > alike[:, k, None])).any(1)
            taken[:, k] = ~hidden & (near[:, k] >= 0) & (taken.sum(1) < most)
        rank = np.argsort(~taken, 1, kind="stable")[:, :most]
        chosen = np.take_along_axis(near, rank, 1)
        return np.pad(chosen, ((0, 0), (0, most - chosen.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, beam: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest ids found for each query, and their cosines.

        ``size`` tells how many vectors the lowest layer has so far."""
        start = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            start = self._walk(layer, queries, start, 4, len(layer))[0]
        return self._walk(self.layers[0], queries, start, beam, size or len(self.layers[0]))

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int, size: int):
        n, beam = len(queries), min(beam, size)
        seen = np.zeros((n, size + 1), bool)
        seen[:, size] = True  # stands for "no vector"
        ids = np.full((n, beam), size, np.int32)
        cosines = np.full((n, beam), -2, np.float32)
        open_ = np.zeros((n, beam), bool)
        active, fresh = np.arange(n), np.where((start < 0) | (start >= size), size, start)
        while True:
            fresh = np.sort(fresh, 1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = size
            fresh[np.take_along_axis(seen[active], fresh, 1)] = size
            seen[active[:, None], fresh] = True
            row, column = np.nonzero(fresh < size)
            found = np.full(fresh.shape, -2, np.float32)
            found[row, column] = np.einsum("kd,kd->k", self.vectors[fresh[row, column]], queries[active[row]])
            all_cosines = np.concatenate([cosines[active], found], 1)
            best = np.argpartition(-all_cosines, beam - 1, 1)[:, :beam]
            cosines[active] = np.take_along_axis(all_cosines, best, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], fresh], 1), best, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], fresh < size], 1), best, 1)
            active = active[open_[active].any(1)]
            if not len(active):
                break
            ahead = np.where(open_[active], cosines[active], -3)
            next_ = np.argpartition(-ahead, min(4, beam) - 1, 1)[:, :min(4, beam)]
            valid = np.take_along_axis(open_[active], next_, 1)
            open_[active[:, None], next_] = False
            nodes = np.where(valid, np.take_along_axis(ids[active], next_, 1), 0)
            fresh = np.where(valid[:, :, None], links[nodes], -1).reshape(len(active), -1)
            fresh = np.where((fresh < 0) | (fresh >= size), size, fresh)
        return np.where(ids == size, -1, ids), cosines

    def links(self, queries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, id) at ``cosine`` or more, with audited beams."""
        near = cosine - 1e-4
        audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
        truth = (queries[audited] @ self.vectors.T >= near).sum()
        beam = BEAM
        while True:
            pairs = []
            for start in range(0, len(queries), SIDE_BY_SIDE):
                rows, width = np.arange(start, min(len(queries), start + SIDE_BY_SIDE)), beam
                while len(rows):
                    ids, cosines = self.search(queries[rows], width)
                    good = (cosines >= near) & (ids >= 0)
                    full = (good.sum(1) > width // 2) & (width < len(self.vectors))
                    row, column = np.nonzero(good & ~full[:, None])
                    pairs.append((rows[row], ids[row, column]))
                    rows, width = rows[full], 4 * width
            query, node = (np.concatenate(p) for p in zip(*pairs))
            if np.isin(query, audited).sum() >= RECALL * truth or beam >= len(self.vectors):
                return query, node
            beam *= 2


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def shard_graphs(classes: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row per shard: its ids, copies, vectors and the graph's layers."""
    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        vectors = unit(np.stack(group["embedding"].to_numpy()))
        order = np.random.default_rng(3).permutation(len(vectors))
        graph = Graph.build(vectors[order].astype(np.float32))
        return pd.DataFrame({
            "width": [vectors.shape[1]], "shard": [group["shard"].iloc[0]], "ids": [group["id"].to_numpy()[order].tobytes()],
            "copies": [group["copies"].to_numpy()[order].tobytes()], "vectors": [vectors[order].tobytes()],
            "layers": [[layer.tobytes() for layer in graph.layers]]})

    shards = F.lit(1 + classes.count() // shard)
    return (classes.withColumn("width", F.size("embedding")).withColumn("shard", F.pmod(F.xxhash64("id"), shards))
            .groupBy("width", "shard").applyInPandas(
                build, "width int, shard long, ids binary, copies binary, vectors binary, layers array<binary>"))


def link_shards(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links between the vectors of two shards, or within one: each linked id,
    the number of vectors it links with, and the smallest id that it reaches."""
    for batch in batches:
        for i in range(batch.num_rows):
            pair = batch.slice(i, 1).to_pylist()[0]
            ids, other = (np.frombuffer(pair[k], np.int64) for k in ("ids", "other_ids"))
            copies, other_copies = (np.frombuffer(pair[k], np.int64) for k in ("copies", "other_copies"))
            vectors, queries = (np.frombuffer(pair[k], np.float64).reshape(-1, pair["width"]) for k in ("vectors", "other_vectors"))
            graph = Graph(vectors.astype(np.float32), [np.frombuffer(x, np.int32).reshape(-1, 2 * DEGREE) for x in pair["layers"]])
            query, node = graph.links(queries.astype(np.float32), cosine)
            exact = np.einsum("kd,kd->k", queries[query], vectors[node]) >= cosine
            query, node = query[exact], node[exact]
            if pair["shard"] == pair["other"]:
                low, high = np.minimum(query, node), np.maximum(query, node)
                query, node = np.divmod(np.unique((low * len(ids) + high)[low != high]), len(ids))
                other_copies, all_ids, all_query = copies, ids, query
            else:
                all_ids, all_query = np.concatenate([ids, other]), query + len(ids)
            order = np.argsort(all_ids, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            a, b = rank[node], rank[all_query]
            counts = np.bincount(a, other_copies[query], len(order)) + np.bincount(b, copies[node], len(order))
            linked = np.flatnonzero(counts)
            roots = local_roots(a, b, len(order))[linked]
            yield pa.RecordBatch.from_arrays([pa.array(all_ids[order[linked]]), pa.array(counts[linked].astype(np.int64)),
                                              pa.array(all_ids[order[roots]])], ["a", "links", "b"])


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Each vector's number of links and its component: vec_id, n_links,
    component_id (the smallest vec_id that links lead to), kept."""
    ship_package(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists(
        "embedding", lambda x: x != 0)
    classes = stored(vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector_classes")
    graphs = stored(shard_graphs(classes), "vector_graphs")
    blocks = graphs.select("width", F.col("shard").alias("other"), F.col("ids").alias("other_ids"),
                           F.col("copies").alias("other_copies"), F.col("vectors").alias("other_vectors"))
    pairs = graphs.join(blocks, "width").where("other >= shard")
    count = max(1, graphs.count() ** 2)
    found = stored(pairs.repartition(count, "shard", "other").mapInArrow(
        lambda batches: link_shards(batches, cosine), "a long, links long, b long"), "vector_links")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    joined = classes.join(links, "id", "left").join(connected_components(found), "id", "left").select(
        "embedding", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return vectors.join(joined, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of the ``embeddings`` table."""
    return linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
