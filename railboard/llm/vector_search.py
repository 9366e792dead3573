"""Nearest neighbours by cosine with an inverted multi-index.

Vectors are split into halves, each quantised with its own codebook, so a pair
of centroids names a cell. A query walks the pairs by summed distance with a
heap until the cells hold enough entries, which are then ranked by their exact
cosine. Cells are packed into slots of bounded size and a large cell is spread
over several; queries travel to the slots in chunks of bounded size.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from railboard.llm.tables import stored
from railboard.llm.text_units import ragged

SLOT_ROWS = 20_000
CHUNK_QUERIES = 20_000
SAMPLE_ROWS = 20_000
SCORE_BLOCK = 256
SAMPLE_QUERIES = 250
SAMPLE_RECALL = 0.97


def usable(vectors: DataFrame) -> DataFrame:
    """``vectors(vec_id, embedding)`` without null, zero or non-finite vectors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def matrix(column: pa.Array, kind=np.float64) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return flat.reshape(len(column), -1)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def codebook(x: np.ndarray, size: int, steps: int = 10) -> np.ndarray:
    """Centroids of the rows of ``x`` by Lloyd's k-means from a fixed start."""
    start = np.random.default_rng(0).permutation(len(x))[:size]
    centres = x[start].copy()
    for _ in range(steps):
        nearest = distances(x, centres).argmin(1)
        count = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, x[:, d], len(centres)) for d in range(x.shape[1])], 1)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances but for the part that is the same for all centres."""
    return (centres**2).sum(1) - 2 * x @ centres.T


def nearest_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> list[int]:
    """Cells by rising summed distance until they hold ``wanted`` entries.

    A pair enters the heap once both pairs before it, in either half, have
    been taken, so few of all pairs are ever looked at.
    """
    a, b = np.argsort(first).tolist(), np.argsort(second).tolist()
    first, second, width = first.tolist(), second.tolist(), len(second)
    taken, found, out = [0] * len(a), 0, []
    heap = [(first[a[0]] + second[b[0]], 0, 0)]
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        cell = a[i] * width + b[j]
        if counts[cell]:
            out.append(cell)
            found += counts[cell]
        taken[i] = j + 1
        if i + 1 < len(a) and taken[i + 1] == j:
            heapq.heappush(heap, (first[a[i + 1]] + second[b[j]], i + 1, j))
        if j + 1 < len(b) and (i == 0 or taken[i - 1] > j + 1):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
    return out


def centroids_for(rows: int) -> int:
    """Centroids of each half, so that the number of cells grows with the square root of the table."""
    return max(32, round(2 * rows**0.25))


def share_to_visit(x: np.ndarray, books: tuple[np.ndarray, np.ndarray], k: int) -> float:
    """The share of entries that queries must look at, in order of their cells, to meet ``SAMPLE_RECALL`` within a sample.

    A whole table holds nearer neighbours than a sample of it, so there the recall is higher.
    """
    half = books[0].shape[1]
    apart = [distances(x[:, :half], books[0]), distances(x[:, half:], books[1])]
    cells, needed = [d.argmin(1) for d in apart], []
    for q in range(min(len(x), SAMPLE_QUERIES)):
        near = x @ x[q]
        near[q] = -9
        rest = np.delete(apart[0][q][cells[0]] + apart[1][q][cells[1]], q)
        true = np.argsort(-near, kind="stable")[: min(k, len(x) - 1)]
        needed.append(np.searchsorted(np.sort(rest), rest[true - (true > q)], "right") / max(1, len(rest)))
    return float(np.quantile(np.concatenate(needed), SAMPLE_RECALL)) if len(x) > 1 else 1.0


def _score(k: int):
    """The ``k`` best entries of a slot for each query of a chunk, among the cells that the query visits."""
    def run(entries: pa.Table, queries: pa.Table) -> pa.Table:
        none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(entries) or not len(queries):
            return none
        ids, once = np.unique(entries.column("vec_id").to_numpy(), return_index=True)
        entries, queries = entries.take(pa.array(once)).combine_chunks(), queries.combine_chunks()
        cell = entries.column("cell").to_numpy()
        x = matrix(pa.concat_arrays(entries.column("embedding").chunks))
        x_size = np.sqrt((x * x).sum(1))
        names, out = queries.column("query_id").to_numpy(), []
        own, cell = np.unique(cell, return_inverse=True)
        visits = [np.searchsorted(own, np.frombuffer(c.as_py(), np.int32)) for c in queries.column("cells")]
        y = matrix(pa.concat_arrays(queries.column("embedding").chunks))
        y_size = np.sqrt((y * y).sum(1))
        for a in range(0, len(y), SCORE_BLOCK):
            block = slice(a, a + SCORE_BLOCK)
            marks = np.zeros((len(visits[block]), len(own) + 1), bool)
            for row, at in zip(marks, visits[block]):
                row[at] = True
            seen = marks[:, cell]
            near = np.where(seen & (names[block, None] != ids), (y[block] / y_size[block, None]) @ (x / x_size[:, None]).T, -9.0)
            least = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids)), None]
            q, e = np.nonzero((near >= least - 1e-9) & (near > -8))
            score = (y[a + q] * x[e]).sum(1) / (y_size[a + q] * x_size[e])
            order = np.lexsort((ids[e], -score, q))
            q, e, score = q[order], e[order], score[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            out.append(pa.table({"query_id": names[a + q], "vec_id": ids[e], "score": score}).filter(pa.array(place < k)))
        return pa.concat_tables([none, *out])
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, visit: float | None = None, at_least: int = 5000,
                       centroids: int | None = None) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of the ``k`` nearest entries found for each query.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``. An entry
    with the query's own id is no candidate. Ties go to the smaller ``vec_id``.
    Each query looks at cells with ``visit`` of all entries and ``at_least``
    that many. By default the share is measured on a sample (see
    ``share_to_visit``) and the number of ``centroids`` grows with the table, so
    that cells get finer and clustered vectors need an ever smaller share. Null, zero and non-finite
    vectors take no part, nor do those whose length isn't the usual one.
    Repeated rows count once. Of equal vectors only the ``k + 1`` smallest ids
    can be in any answer, so no more are kept. The codebooks come from at most
    ``SAMPLE_ROWS`` vectors; every vector is indexed.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    spark = vectors.sparkSession
    same = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    rows = usable(vectors)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow().column(0).combine_chunks()
    if not len(sample):
        return spark.createDataFrame([], schema)
    sample = sample if isinstance(sample, pa.Array) else pa.concat_arrays(sample.chunks)
    lengths = sample.value_lengths().to_numpy()
    length = int(np.bincount(lengths).argmax())
    x, half = unit_rows(matrix(sample.filter(pa.array(lengths == length)))), length // 2
    size = centroids or centroids_for(rows.count())
    books = codebook(x[:, :half], size), codebook(x[:, half:], size)
    visit = visit or share_to_visit(x, books, k)
    width, n_cells = len(books[1]), len(books[0]) * len(books[1])

    def halves(column):
        x = unit_rows(matrix(column))
        return distances(x[:, :half], books[0]), distances(x[:, half:], books[1])

    def place(batches):
        for batch in batches:
            first, second = halves(batch.column("embedding"))
            cell = first.argmin(1) * width + second.argmin(1)
            yield pa.record_batch([batch.column("vec_id"), batch.column("embedding"), pa.array(cell, pa.int64())], ["vec_id", "embedding", "cell"])

    kind = rows.schema["embedding"].dataType.simpleString()
    usual = F.size("embedding") == length
    kept = rows.filter(usual).withColumn("copy", F.dense_rank().over(same)).filter(F.col("copy") <= k + 1).drop("copy")
    entries = stored(kept.mapInArrow(place, f"vec_id long, embedding {kind}, cell long"), "vector-cells")
    counts = np.zeros(n_cells, np.int64)
    for cell, n in entries.groupBy("cell").count().collect():
        counts[cell] = n
    parts = -(-counts // SLOT_ROWS)
    first_slot, slot, filled = np.zeros(n_cells, np.int64), 0, 0
    for cell in range(n_cells):
        if parts[cell] > 1 or filled + counts[cell] > SLOT_ROWS:
            slot, filled = slot + 1, 0
        first_slot[cell] = slot
        filled += counts[cell]
        if parts[cell] > 1:
            slot, filled = slot + parts[cell], 0
    wanted = max(at_least, int(np.ceil(visit * counts.sum())))
    count_list = counts.tolist()

    def visit_cells(batches):
        for batch in batches:
            first, second = halves(batch.column("embedding"))
            rows, slots, cells = [], [], []
            for i in range(len(first)):
                near = np.array(nearest_cells(first[i], second[i], count_list, wanted), np.int32)
                # a large cell lies in several slots, and a slot holds several small cells
                each = np.repeat(near, parts[near])
                to = np.repeat(first_slot[near], parts[near]) + ragged(np.zeros(len(near), np.int64), parts[near])
                order = np.argsort(to, kind="stable")
                to, begin = np.unique(to[order], return_index=True)
                rows += [i] * len(to)
                slots.append(to)
                cells += [c.tobytes() for c in np.split(each[order], begin[1:])]
            if rows:
                at = pa.array(rows)
                yield pa.record_batch([batch.column("vec_id").take(at), batch.column("embedding").take(at), pa.array(np.concatenate(slots)), pa.array(cells, pa.binary())],
                                      ["query_id", "embedding", "slot", "cells"])

    asked = usable(queries).filter(usual).dropDuplicates(["vec_id"])
    chunks = 1 + asked.count() // CHUNK_QUERIES
    to_slots = asked.mapInArrow(visit_cells, f"query_id long, embedding {kind}, slot long, cells binary").withColumn(
        "chunk", F.pmod(F.xxhash64("query_id"), F.lit(chunks)))
    layout = spark.createDataFrame([(c, int(first_slot[c]), int(parts[c])) for c in np.flatnonzero(counts).tolist()], "cell long, first long, parts long")
    in_slots = entries.join(F.broadcast(layout), "cell").select(
        "vec_id", "embedding", "cell", (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).alias("slot"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("chunk"))
    best = in_slots.groupBy("slot", "chunk").cogroup(to_slots.groupBy("slot", "chunk")).applyInArrow(
        _score(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
