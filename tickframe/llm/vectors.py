"""Near-duplicate vectors: inverted lists, product-quantised residuals, and exact cosines at the end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components, join_trees
from tickframe.runtime import cut_lineage

#: Vectors of one list that meet in one task: members, and as many that look for neighbours there.
TILE = 4096
_PARTS, _CODES = 8, 256


def near_vectors(vectors: DataFrame, least: float = 0.95, probes: int = 8, sample: int = 20_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, n_links, component_id, kept)``: vectors linked by a cosine of ``least`` or more.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id reachable by
    links, and ``kept`` marks the vectors that bear their component's id. Equal vectors are compared once.

    Centres of lists and codes of residuals are fitted on ``sample`` distinct vectors at most. Every vector
    joins the list of its nearest centre and looks for neighbours in its ``probes`` nearest lists. There,
    distances to the coded members come from lookup tables; how far a code is off is known for each member, so
    no neighbour in the list is lost. Exact cosines decide. Large lists are searched tile by tile, and a
    task returns sums and a spanning forest of its links, never all pairs.

    Vectors that are null, zero, or hold null or non-finite values, or whose length isn't the commonest, link
    with nothing and are kept. Repeated rows are linked like equal vectors; a null id counts for nothing.
    """
    values = F.col(vector_col)
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(finite, values).alias("vector"))
    length = rows.where("id is not null and vector is not null").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = F.col("vector").isNotNull() & (F.size("vector") == F.lit(length["size"] if length else 0))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector"))).withColumn("name", F.xxhash64("vector", F.lit(1)))
    classes = cut_lineage(rows.where("id is not null and vector is not null").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("n")))
    links = cut_lineage(_search(classes, least, probes, sample))
    sums = links.where("other is null").groupBy("one").agg(F.sum("links").alias("links"))
    components = connected_components(links.where("other is not null"), "one", "other")
    classes = classes.withColumn("name", F.xxhash64("vector", F.lit(1))).join(sums, F.col("first") == F.col("one"), "left").join(components, F.col("first") == F.col("node"), "left")
    found = cut_lineage(classes.select("name", F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("component", "first").alias("component")))
    joined = rows.join(found, (rows["name"] == found["name"]) & (rows["vector"] == found["_vector"]), "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))


def _means(rows: np.ndarray, k: int, steps: int, seed: int = 0) -> np.ndarray:
    """k-means centres."""
    centres = rows[np.random.default_rng(seed).choice(len(rows), k, replace=False)]
    for _ in range(steps):
        nearest = _nearest(rows, centres, 1)[:, 0]
        order = np.argsort(nearest, kind="stable")
        names, starts = np.unique(nearest[order], return_index=True)
        centres = centres.copy()
        centres[names] = np.add.reduceat(rows[order], starts) / np.diff(np.append(starts, len(rows)))[:, None]
    return centres


def _apart(centres: np.ndarray, reach: float) -> np.ndarray:
    """Centres of which no two are within ``reach``, so that a dense group falls into few lists."""
    kept = np.ones(len(centres), bool)
    for k, centre in enumerate(centres):
        if kept[k]:
            kept[k + 1 :] &= ((centres[k + 1 :] - centre) ** 2).sum(1) > reach**2
    return centres[kept]


def _nearest(rows: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest centres of each row, the nearest first."""
    squares, found = (centres**2).sum(1), []
    for begin in range(0, len(rows), 2048):
        far = squares - 2 * rows[begin : begin + 2048] @ centres.T
        some = np.argpartition(far, k - 1, axis=1)[:, :k] if k < len(centres) else np.tile(np.arange(len(centres)), (len(far), 1))
        found.append(np.take_along_axis(some, np.argsort(np.take_along_axis(far, some, 1), axis=1, kind="stable"), 1))
    return np.concatenate(found).astype(np.int32)


def _unit(vectors: list | pa.Array) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    flat = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.sqrt((flat**2).sum(1, keepdims=True))


def _search(classes: DataFrame, least: float, probes: int, sample: int) -> DataFrame:
    """``(one, other, links)``: links of a spanning forest; and, where ``other`` is null, how many vectors ``one`` links with."""
    schema = "one long, other long, links long"
    some = classes.orderBy(F.xxhash64("first")).limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    if len(some) < 2:
        return classes.sparkSession.createDataFrame([], schema)
    rows = _unit(some).astype(np.float32)
    n = classes.count()
    # A rounding error's worth is added to the distance that a cosine of ``least`` allows.
    reach = float(np.sqrt(max(2 - 2 * least, 0))) + 1e-4
    centres = _apart(_means(rows, max(1, min(int(4 * n**0.5), len(rows) // 8)), 8), reach)
    probes = min(probes, len(centres))
    parts = np.array_split(np.arange(rows.shape[1]), min(_PARTS, rows.shape[1]))
    rest = rows - centres[_nearest(rows, centres, 1)[:, 0]]
    codes = [_means(rest[:, part], min(_CODES, len(rest)), 5) for part in parts]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = _nearest(_unit(batch.column("vector")).astype(np.float32), centres, probes)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.int32()))], ["vector", "first", "n", "lists"])

    kind = classes.schema["vector"].dataType.simpleString()
    placed = cut_lineage(classes.select("vector", "first", "n").mapInArrow(nearest, f"vector {kind}, first long, n long, lists array<int>"))
    # One row for each list, and there are at most an eighth as many lists as sampled vectors.
    sizes = placed.select(F.explode("lists").alias("list"), F.col("lists")[0].alias("own")).groupBy("list").agg(F.count("*").alias("guests"), F.count_if(F.col("list") == F.col("own")).alias("members"))
    tiles = F.broadcast(sizes.select("list", F.ceil(F.col("guests") / TILE).alias("g"), F.greatest(F.ceil(F.col("members") / TILE), F.lit(1)).alias("m")))
    mine, turn = F.xxhash64("first"), lambda n: F.sequence(F.lit(0), n.cast("int") - 1)
    guests = placed.withColumn("list", F.explode("lists")).join(tiles, "list").withColumn("guest", F.pmod(mine, "g").cast("int")).withColumn("member", F.explode(turn(F.col("m")))).withColumn("role", F.lit(0))
    members = placed.withColumn("list", F.col("lists")[0]).join(tiles, "list").withColumn("member", F.pmod(mine, "m").cast("int")).withColumn("guest", F.explode(turn(F.col("g")))).withColumn("role", F.lit(1))
    columns = ["list", "guest", "member", "role", "vector", "first", "n", "lists"]

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        role = table["role"].to_numpy()
        if role.max() == 0:  # no vector has this centre as its nearest
            return pa.table({"one": pa.array([], pa.int64()), "other": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        centre = centres[table["list"][0].as_py()]
        unit, ids, n = _unit(table["vector"].combine_chunks()), table["first"].to_numpy(), table["n"].to_numpy()
        lists = np.array(table["lists"].to_pylist())
        guest, member = np.flatnonzero(role == 0), np.flatnonzero(role == 1)
        rest = (unit - centre).astype(np.float32)
        code = [_nearest(rest[member][:, part], book, 1)[:, 0] for part, book in zip(parts, codes)]
        off = np.sqrt(sum(((rest[member][:, part] - book[c]) ** 2).sum(1) for part, book, c in zip(parts, codes, code)))
        names, where = np.unique(ids, return_inverse=True)
        root, links = np.arange(len(names)), np.zeros(len(names), np.int64)
        for begin in range(0, len(guest), 256):
            some = guest[begin : begin + 256]
            far = np.zeros((len(some), len(member)), np.float32)
            for part, book, c in zip(parts, codes, code):
                table_of = ((rest[some][:, None, part] - book) ** 2).sum(2)
                far += table_of[:, c]
            a, b = np.nonzero(np.sqrt(far) <= reach + off)
            a, b = some[a], member[b]
            near = np.concatenate([np.zeros(0, bool), *[np.einsum("ij,ij->i", unit[a[k : k + 65536]], unit[b[k : k + 65536]]) >= least for k in range(0, len(a), 65536)]])
            near &= ids[a] != ids[b]
            a, b = a[near], b[near]
            np.add.at(links, where[a], n[b])
            # The member counts this link itself if it looks into the guest's own list.
            unseen = ~(lists[b] == lists[a][:, :1]).any(1)
            np.add.at(links, where[b[unseen]], n[a[unseen]])
            root = join_trees(root, where[a], where[b])
        counted, linked = np.flatnonzero(links), np.flatnonzero(root != np.arange(len(root)))
        other = pa.concat_arrays([pa.nulls(len(counted), pa.int64()), pa.array(names[root[linked]])])
        return pa.table({"one": np.concatenate([names[counted], names[linked]]), "other": other, "links": np.concatenate([links[counted], np.zeros(len(linked), np.int64)])})

    return guests.select(columns).unionAll(members.select(columns)).groupBy("list", "guest", "member").applyInArrow(compare, schema)

