"""Manifest of a dataset: a hash tree over its rows, with a version for every changed row.

The rows of a group (a source, say) are the leaves of a tree, and the groups'
roots are the leaves of one more tree above them.  Three nodes at a time are
hashed into the next level.

The trees are persistent.  A changed leaf does not alter the tree but begins a
version of it, which copies the leaf's ancestors and shares every other node.
Trees are cut into aligned blocks of 3 ** 7 leaves, so that a large group is
spread over many tasks: a task copies the ancestors within its block, and the
version goes on through the blocks above, whose nodes were joined to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cardsentry.operators.ordering import with_global_position
from cardsentry.session import materialize

FANOUT, HEIGHT = 3, 7
BLOCK = FANOUT**HEIGHT


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row's values in order: a null is ``-``, any other value its length in UTF-8 bytes, a colon and itself."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def levels(leaves: list[str], size: int) -> list[list[str]]:
    """All levels of a block, up to one node, in a tree of ``size`` leaves."""
    found = [leaves]
    while size > 1 and len(found) <= HEIGHT:
        below = found[-1]
        found.append([digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return found


def siblings(block: list[list[str]], place: int) -> Iterator[tuple[str, str]]:
    """For every level below the top of a block, the digests before and after a leaf's ancestor in its run."""
    for level in block[:-1]:
        start = place - place % FANOUT
        yield "".join(level[start:place]), "".join(level[place + 1 : start + FANOUT])
        place //= FANOUT


def copied_path(leaf: str, beside: list[tuple[str, str]]) -> list[str]:
    """A changed leaf's version: the copies of its ancestors, the new root last; all other nodes are shared."""
    found = []
    for before, after in beside:
        leaf = digest(before + leaf + after)
        found.append(leaf)
    return found


def _schema(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


_LONG, _TEXT, _TEXTS = T.LongType(), T.StringType(), T.ArrayType(T.StringType())
_NODES = _schema(tree=_LONG, size=_LONG, place=_LONG, digest=_TEXT)
_PATHS = _schema(tree=_LONG, place=_LONG, before=_TEXTS, after=_TEXTS, subroot=_TEXT, root=_TEXT)


def _table(schema: T.StructType, columns: list[list]) -> pa.Table:
    names = to_arrow_schema(schema)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, names)], schema=names)


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The nodes at the tops of all blocks, which are the leaves of the next blocks."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size, place = table["size"][0].as_py(), table["place"][0].as_py()
        top = levels(table["digest"].to_pylist(), size)[-1][0]
        return _table(_NODES, [[table["tree"][0].as_py()], [-(-size // BLOCK)], [place // BLOCK], [top]])

    return nodes.select("tree", "size", "place", "digest").groupBy("tree", F.floor(F.col("place") / BLOCK)).applyInArrow(run, _NODES)


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The given nodes, the tops of their blocks, and so on until every tree has one node."""
    found = [nodes]
    while (found[-1].agg(F.max("size")).first()[0] or 0) > 1:
        found.append(materialize(_block_roots(found[-1]), "tree"))
    return found


def _descend(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """What lies beside the way from every node to the root, given that of the tops of their blocks."""

    def run(table: pa.Table, top: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        block = levels(table["digest"].to_pylist(), table["size"][0].as_py())
        ((_, _, before, after, subroot, root),) = (tuple(r.values()) for r in top.to_pylist())
        beside = [list(siblings(block, i)) for i in range(len(table))]
        n = len(table)
        return _table(
            _PATHS,
            [table["tree"].to_pylist(), table["place"].to_pylist(), [[b for b, _ in x] + before for x in beside], [[a for _, a in x] + after for x in beside], [subroot] * n, [root] * n],
        )

    blocks = nodes.select("tree", "size", "place", "digest").groupBy("tree", F.floor(F.col("place") / BLOCK))
    return blocks.cogroup(above.groupBy("tree", "place")).applyInArrow(run, _PATHS)


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``tree``, its ``size`` and their ``place`` in it; trees are numbered in the order of their groups."""
    ordered = with_global_position(leaves, [F.col("_group").asc_nulls_first(), F.col("_order").asc_nulls_first(), F.col("leaf")], "_row")
    groups = materialize(ordered.groupBy(F.col("_group").alias("_g")).agg(F.min("_row").alias("tree"), F.count("*").alias("size")), "groups")
    placed = ordered.join(groups, F.col("_group").eqNullSafe(F.col("_g")))
    return placed.select("id", "leaf", "changed", "tree", "size", (F.col("_row") - F.col("tree")).alias("place"))


def verify_versions(rows: DataFrame, columns: list[str], group: str, id: str, changed: dict[str, Column], copies: bool = False) -> DataFrame:
    """Check every row, as it has become, against the tree of the rows as they were.

    ``columns`` are what a leaf covers; ``changed`` gives the new values of
    some of them.  Returns per row its ``id``, ``leaf``, its group's
    ``subroot``, the ``root``, ``proof_sha256`` (of all digests beside its way
    to the root), ``folded_root`` (of its own version) and whether that is
    still the root (``verified``).  ``copies`` adds the digests of the nodes
    that the row's version copied, from the leaf's parent to the root; an
    unchanged row has none.

    Leaves are ordered by id, nulls first, and by digest where ids repeat;
    groups by name, null first.  A group of one row is its own subroot.
    """
    now = leaf_digest([F.col(c) for c in columns])
    then = leaf_digest([changed.get(c, F.col(c)) for c in columns])
    found = rows.select(F.col(group).alias("_group"), F.col(id).alias("_order"), F.col(id).alias("id"), now.alias("leaf"), then.alias("changed"))
    leaves = materialize(_placed(found), "leaves")
    texts = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    result = _schema(**{id: rows.schema[id].dataType}, **dict.fromkeys(texts, _TEXT), verified=T.BooleanType(), **({"copies": _TEXTS} if copies else {}))

    trees = _climb(leaves.select("tree", "size", "place", F.col("leaf").alias("digest")))
    if len(trees) == 1:  # groups of one row each, or none at all: the leaves are the subroots
        trees.append(trees[0])
    subroots = with_global_position(trees[-1].select("tree", "digest"), [F.col("tree")], "place")
    n = subroots.count()
    numbered = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(n).cast("long").alias("size"), (F.col("place") - 1).alias("place"), "digest", F.col("tree").alias("group"))
    subroots = materialize(numbered, "subroots")
    upper = _climb(subroots)
    none = F.array().cast("array<string>")
    paths = upper[-1].select("tree", "place", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        paths = materialize(_descend(nodes, paths), "paths")
    ways = subroots.join(paths.drop("tree", "subroot"), "place")
    paths = ways.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "before", "after", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(trees[1:-1]):
        paths = materialize(_descend(nodes, paths), "paths")

    def run(table: pa.Table, top: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        leaf, now = table["leaf"].to_pylist(), table["changed"].to_pylist()
        block = levels(leaf, table["size"][0].as_py())
        ((_, _, before, after, subroot, root),) = (tuple(r.values()) for r in top.to_pylist())
        above = list(zip(before, after))
        proofs, versions = [], []
        for i, (a, b) in enumerate(zip(leaf, now)):
            beside = [*siblings(block, i), *above]
            proofs.append(digest("".join(x + y for x, y in beside)))
            versions.append(copied_path(b, beside) if a != b else [])
        folded = [root if a == b else [b, *v][-1] for a, b, v in zip(leaf, now, versions)]
        k = len(leaf)
        columns = [table["id"].to_pylist(), leaf, [subroot] * k, [root] * k, proofs, folded, [f == root for f in folded]]
        return _table(result, columns + [versions] * copies)

    blocks = leaves.groupBy("tree", F.floor(F.col("place") / BLOCK))
    return blocks.cogroup(paths.groupBy("tree", "place")).applyInArrow(run, result)
