"""Near duplicates among vectors of one label, by a neighbour graph refined in rounds (NN-descent).

The first graph comes from sorted orders: vectors are sorted by the signs of
random projections, and those that stand together in a block are compared. Then
neighbours of one vector are compared with each other, which leads from near
vectors to nearer ones. A list full of links is enlarged. Vectors are compared
in blocks of bounded size, however many are alike. A block also tells which of
its vectors are linked by any chain, so a full list never hides that two groups
belong together. A sample of vectors is compared with all rows of its label
(the audit); while too many of its links are missing from the graph, more orders
are added.

The graph only finds groups. Inside each group all vectors are compared in double
precision, block by block, which gives exact links, counts and components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.components import connected_components
from pricepanel.llm.words import mix
from pricepanel.session import new_work_dir, ship_package

MIN_COSINE = 0.93
# Codes of one byte per dimension are off by less than this in almost all cosines.
CODE_ERROR = 0.01
# Vectors further apart than this are no use as steps towards a link.
LIST_COSINE = 0.5
LIST_SIZE = 8
MAX_LIST_SIZE = 32
ORDERS = 8
REFINEMENTS = 2
COMPARED_AT_ONCE = 512

AUDITED = 256
LEAST_RECALL = 0.98
MAX_PASSES = 6

# Members of a group are compared exactly in blocks of about this many.
EXACT_BLOCK = 2048
ROWS_PER_PARTITION = 50_000


def unique_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows with the key of their vector, and one row per distinct vector.

    Vectors that can't have a cosine, and those without a label, have no key.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    nonzero = F.exists("embedding", lambda x: x != 0)
    usable = F.col("label").isNotNull() & F.coalesce(finite & nonzero, F.lit(False))
    key = F.struct(
        F.xxhash64("label", "embedding").alias("a"), F.xxhash64("embedding", F.lit(1), "label").alias("b")
    )
    keyed = vectors.select("vec_id", F.when(usable, key).alias("key"), "label", "embedding")
    distinct = (
        keyed.where(F.col("key").isNotNull() & F.col("vec_id").isNotNull())
        .groupBy("key")
        .agg(
            F.min("vec_id").alias("node"),
            F.count(F.lit(1)).alias("copies"),
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
        )
    )
    return keyed.select("vec_id", "key"), distinct


def unit_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1, filled up with zeros to one width, and their own widths."""
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(sizes), int(sizes.max(initial=1))))
    at = np.repeat(np.arange(len(sizes)), sizes)
    rows[at, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True)), sizes


def coded(distinct: DataFrame) -> DataFrame:
    """``node, label, code``: unit vectors with one byte per dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, sizes = unit_rows(batch.column(2))
                largest = np.abs(rows).max(axis=1, keepdims=True)
                codes = np.rint(rows / largest * 127).astype(np.int8)
                values = pa.array([c[:n].tobytes() for c, n in zip(codes, sizes)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), values], ["node", "label", "code"])

    return distinct.select("node", F.col("label").cast("long").alias("label"), "embedding").mapInArrow(
        run, "node long, label long, code binary"
    )


def decoded(codes: list[bytes]) -> np.ndarray:
    width = max(map(len, codes))
    rows = np.frombuffer(b"".join(c.ljust(width, b"\0") for c in codes), dtype=np.int8)
    rows = rows.reshape(len(codes), width).astype(np.float32)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def least_linked(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric table of links, the first row that a chain of links leads to."""
    roots = np.arange(len(linked))
    todo = linked.sum(axis=1) > linked.diagonal()
    for start in np.flatnonzero(todo):
        if not todo[start]:
            continue
        front = np.array([start])
        while len(front):
            todo[front] = False
            roots[front] = start
            front = np.flatnonzero(linked[front].any(axis=0) & todo)
    return roots


def compare_blocks(members: DataFrame, list_size: int) -> DataFrame:
    """Compare rows that stand together: ``node``, its ``near`` ones, and a ``root`` it is linked with.

    ``members`` has ``place, node, code`` and is sorted so that rows of one
    ``place`` follow each other. Long places are cut into blocks.
    """

    def compared(nodes: np.ndarray, codes: list[bytes]) -> Iterator[tuple[int, list, int]]:
        nodes, first = np.unique(nodes, return_index=True)
        if len(nodes) < 2:
            return
        units = decoded([codes[i] for i in first])
        cosines = units @ units.T
        roots = least_linked(cosines >= MIN_COSINE - CODE_ERROR)
        np.fill_diagonal(cosines, -1)
        size = min(list_size, len(nodes) - 1)
        best = np.argpartition(-cosines, size - 1, axis=1)[:, :size]
        for row in np.flatnonzero(cosines.max(axis=1) >= LIST_COSINE).tolist():
            near = [(float(cosines[row, i]), int(nodes[i])) for i in best[row] if cosines[row, i] >= LIST_COSINE]
            yield int(nodes[row]), near, int(nodes[roots[row]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, nodes, codes, found = None, [], [], []

        def packed() -> pa.RecordBatch:
            columns = list(zip(*found))
            near = pa.array(
                [[{"cosine": c, "node": n} for c, n in row] for row in columns[1]],
                pa.list_(pa.struct([("cosine", pa.float32()), ("node", pa.int64())])),
            )
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), near, pa.array(columns[2], pa.int64())], ["node", "near", "root"]
            )

        for batch in batches:
            for here, node, code in zip(*(c.to_pylist() for c in batch.columns)):
                if here != place or len(nodes) == COMPARED_AT_ONCE:
                    found.extend(compared(np.array(nodes, np.int64), codes))
                    place, nodes, codes = here, [], []
                nodes.append(node)
                codes.append(code)
                if len(found) >= 10_000:
                    yield packed()
        found.extend(compared(np.array(nodes, np.int64), codes))
        if found:
            yield packed()

    return members.select("place", "node", "code").mapInArrow(
        run, "node long, near array<struct<cosine: float, node: long>>, root long"
    )


def sorted_orders(codes: DataFrame, first_order: int, partitions: int) -> DataFrame:
    """Every vector once per order, sorted by label and the signs of 62 random projections."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = decoded(batch.column(2).to_pylist())
            for order in range(first_order, first_order + ORDERS):
                # Drawn by dimension, so a vector has the same signs beside longer ones.
                planes = np.array(
                    [np.random.default_rng([order, i]).standard_normal(62) for i in range(units.shape[1])]
                )
                signs = ((units @ planes) > 0) @ (1 << np.arange(62, dtype=np.int64))
                place = pa.array(mix(np.full(1, order, np.uint64)).view(np.int64).repeat(len(units)))
                yield pa.RecordBatch.from_arrays(
                    [place, batch.column(1), pa.array(signs), batch.column(0), batch.column(2)],
                    ["turn", "label", "signs", "node", "code"],
                )

    keys = ["turn", "label", "signs", "node"]
    return (
        codes.select("node", "label", "code")
        .mapInArrow(run, "turn long, label long, signs long, node long, code binary")
        .repartitionByRange(partitions, *keys)
        .sortWithinPartitions(*keys)
        .select(F.xxhash64("turn", "label").alias("place"), "node", "code")
    )


def neighbourhoods(lists: DataFrame, codes: DataFrame) -> DataFrame:
    """Every vector with its neighbours and those it is a neighbour of, one place per vector."""
    near = lists.select("node", F.explode("near.node").alias("other"))
    members = (
        near.select(F.col("node").alias("place"), F.col("other").alias("node"))
        .unionAll(near.select(F.col("other").alias("place"), "node"))
        .unionAll(lists.select(F.col("node").alias("place"), "node"))
        .distinct()
    )
    joined = members.join(codes.select("node", "code"), "node")
    return joined.repartition("place").sortWithinPartitions("place", F.xxhash64("place", "node"))


def merged_lists(found: DataFrame, list_size: int) -> DataFrame:
    """The nearest of all neighbours found for each vector."""
    nearest = F.reverse(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))))
    return found.groupBy("node").agg(F.slice(nearest, 1, list_size).alias("near"))


def audited_links(codes: DataFrame, n_nodes: int) -> DataFrame:
    """Links ``a, b`` of about ``AUDITED`` vectors, found by comparing them with all rows."""
    spark = codes.sparkSession
    share = max(1, n_nodes // AUDITED)
    drawn = codes.where(F.pmod(F.xxhash64("node", F.lit(7)), F.lit(share)) == 0).limit(2 * AUDITED).collect()
    width = max((len(r["code"]) for r in drawn), default=1)
    sample = spark.sparkContext.broadcast(
        ([r["node"] for r in drawn], [r["label"] for r in drawn], [r["code"].ljust(width, b"\0") for r in drawn])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, labels, sampled = sample.value
        for batch in batches:
            if batch.num_rows and nodes:
                units = decoded([*sampled, *batch.column(2).to_pylist()])
                cosines = units[: len(nodes)] @ units[len(nodes) :].T
                same = np.array(labels)[:, None] == batch.column(1).to_numpy()[None, :]
                a, b = np.nonzero(same & (cosines >= MIN_COSINE))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(nodes)[a]), pa.array(batch.column(0).to_numpy()[b])], ["a", "b"]
                )

    return codes.select("node", "label", "code").mapInArrow(run, "a long, b long").where("a <> b")


def neighbour_groups(codes: DataFrame, folder: str) -> DataFrame:
    """``node, root``: vectors that may be linked have one root; vectors without links are absent."""
    spark = codes.sparkSession
    n_nodes = codes.count()
    partitions = max(spark.sparkContext.defaultParallelism, n_nodes * ORDERS // ROWS_PER_PARTITION)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    audit = stored(audited_links(codes, n_nodes), "audit")
    expected = audit.count()
    lists = links = None
    for turn in range(MAX_PASSES):
        size = LIST_SIZE
        found = stored(compare_blocks(sorted_orders(codes, turn * ORDERS, partitions), size), f"orders-{turn}")
        for step in range(REFINEMENTS + 1):
            new = found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b"))
            links = new if links is None else links.unionAll(new)
            if step == REFINEMENTS:
                break
            known = found.select("node", "near")
            lists = merged_lists(known if lists is None else known.unionAll(lists), size)
            lists = stored(lists, f"lists-{turn}-{step}")
            # A list full of links may hide others.
            saturated = F.element_at("near", -1).cosine >= MIN_COSINE
            if size < MAX_LIST_SIZE and not lists.where((F.size("near") == size) & saturated).isEmpty():
                size *= 2
            found = stored(compare_blocks(neighbourhoods(lists, codes), size), f"refined-{turn}-{step}")
        groups = connected_components(links.distinct())
        if not expected:
            return groups
        first, second = (groups.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
        together = audit.join(first, "a").join(second, "b").where("root_a = root_b").count()
        if together >= LEAST_RECALL * expected:
            return groups
    return groups


def exact_links(groups: DataFrame, distinct: DataFrame) -> DataFrame:
    """Compare all members of each group: ``node``, its number of links ``n``, and a ``root`` it is linked with.

    A group's members are dealt into blocks; a cell holds two blocks (or one
    with itself) and counts the links between them.
    """
    sizes = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / EXACT_BLOCK).cast("int").alias("blocks"))
    cells = (
        groups.join(sizes, "root")
        .join(distinct.select("node", "copies", "embedding"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .withColumn("cell", F.xxhash64("root", "low", "high"))
    )

    def compared(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        nodes, copies = (table.column(c).to_numpy() for c in ("node", "copies"))
        block = table.column("block").to_numpy()
        units, _ = unit_rows(table.column("embedding").chunk(0))
        crossing = bool((table.column("low").to_numpy() != table.column("high").to_numpy()).any())
        linked = np.empty((len(nodes), len(nodes)), dtype=bool)
        for start in range(0, len(nodes), 512):
            linked[start : start + 512] = units[start : start + 512] @ units.T >= MIN_COSINE
        if crossing:
            linked &= block[:, None] != block[None, :]
        np.fill_diagonal(linked, False)
        return pa.RecordBatch.from_arrays(
            [pa.array(nodes), pa.array((linked @ copies).astype(np.int64)), pa.array(nodes[least_linked(linked)])],
            ["node", "n", "root"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cell = [], None
        for batch in batches:
            keys = batch.column(0).to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                if held and keys[start] != cell:
                    yield compared(held)
                    held = []
                cell = keys[start]
                held.append(batch.slice(start, end - start))
        if held:
            yield compared(held)

    columns = ["cell", "node", "copies", "embedding", "block", "low", "high"]
    return (
        cells.select(columns)
        .repartition("cell")
        .sortWithinPartitions("cell", "node")
        .mapInArrow(run, "node long, n long, root long")
    )


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, label, embedding``.

    Two rows are linked if their labels are equal and their vectors' cosine, in
    double precision, is at least ``MIN_COSINE``. ``component_id`` is the least
    id that links lead to, and the row with that id is kept.

    A row with a null label, or a vector that is null, empty, zero or has a null
    or non-finite component, has no links and is kept. Equal vectors are
    compared once and count each. Shorter vectors are filled up with zeros.
    Repeated rows each give a row; an empty table gives none. Rows with a null
    id keep it and are no one's links. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "embedding-groups")
    keyed, distinct = unique_vectors(vectors)
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    coded(distinct).write.parquet(f"{folder}/codes")
    groups = neighbour_groups(spark.read.parquet(f"{folder}/codes"), folder)
    exact_links(groups, distinct).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counts = links.groupBy("node").agg(F.sum("n").alias("others"))
    roots = connected_components(links.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = (
        distinct.select("key", "node", "copies")
        .join(counts, "node", "left")
        .join(roots, "node", "left")
        .select(
            "key",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("component_id"),
        )
    )
    usable = F.col("vec_id").isNotNull()
    return (
        keyed.join(nodes, "key", "left")
        .select(
            "vec_id",
            F.when(usable, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
            F.when(usable, F.coalesce("component_id", "vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The links and group of every vector of the embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
