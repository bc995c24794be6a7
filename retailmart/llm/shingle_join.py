"""Near-duplicate documents: an exact set similarity join over word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets reaches
a threshold. The join works with groups of similar sets instead of pairs:

1. Equal sets become one node, however many documents hold them.
2. Shingles are ordered, rare ones first. A node is looked up only by the first part
   of its set, long enough that two similar sets must share several shingles there.
   Shingles that only one node looks up are dropped.
3. Nodes are compared with one close node each, and linked ones are joined. This
   settles most members of a large family of copies without comparing them all.
4. Similar nodes are put in groups of bounded size, and each group stores the union
   of its members' shingles. Counting the shingles that a node shares with a group
   bounds its similarity to every member, so only groups that can hold a new link are
   opened and compared exactly.

The order of shingles and the choice of groups decide only how much work is done.
The links are complete, and every one is checked on whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailmart.functions.ids import scratch_path
from retailmart.llm.components import connected_components
from retailmart.llm.text_hashes import mix, shingles, text_blocks, word_hashes

GROUP_NODES = 256
FREQUENT = 1_000_000  # shingles that the order knows to be frequent
BITS = 26  # of the bit tables that spare rows without a partner a shuffle


def _sets(texts: pa.StringArray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of every text that has words."""
    for a, _, raw, ends in text_blocks(texts):
        hashes, upto = word_hashes(raw, ends)
        for i, (b, e) in enumerate(zip(np.r_[0, upto[:-1]], upto, strict=True)):
            if e > b:
                yield a + i, np.unique(shingles(hashes[b:e], size)).view(np.int64)


def _node(found: np.ndarray) -> int:
    """A number for the set; equal sets have equal ones."""
    total = mix(found.view(np.uint64)).sum(dtype=np.uint64) + np.uint64(len(found))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _bit_table(keys: DataFrame, key: str) -> np.ndarray:
    """A table of ``2 ** BITS`` bits, set at each key's last bits; its size does not depend on the keys."""
    place = F.col(key).bitwiseAND(F.lit((1 << BITS) - 1))
    words = (
        keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow().to_pandas()
    )
    table = np.zeros(1 << (BITS - 6), np.int64)
    table[words["word"]] = words["bits"]
    return table


def _in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & ((1 << BITS) - 1)
    return (table[place >> 6] >> (place & 63)) & 1 > 0


class ShingleJoin:
    """The join's parameters: words per shingle, and the least similarity in hundredths."""

    def __init__(self, size: int = 5, percent: int = 80):
        self.size, self.percent = size, percent

    def partner(self, n):
        """The smallest set that can be similar to one of ``n`` shingles; also the least overlap."""
        return (n * self.percent + 99) // 100

    def shared(self, n):
        """How many shingles two similar sets must share in their looked-up parts."""
        return 1 + n // 25

    def lookups(self, n: int) -> int:
        return n - self.partner(n) + self.shared(n)

    # Each pass below reads the texts and sends on only what is named.

    def nodes(self, docs: DataFrame) -> DataFrame:
        """Per document its ``node`` and ``size`` (null and 0 without words).

        The same rows carry the shingles that several documents of a batch share,
        with their number, in ``token`` and ``seen``.
        """

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, n = batch.column("doc_id"), len(batch)
                node, size = np.zeros(n, np.int64), np.zeros(n, np.int64)
                held, many = [], 0

                def common() -> tuple[np.ndarray, np.ndarray]:
                    tokens = np.concatenate(held) if held else np.zeros(0, np.int64)
                    slots = tokens.view(np.uint64) >> np.uint64(42)
                    counts = np.bincount(slots.astype(np.int64), minlength=1 << 22)
                    tokens, seen = np.unique(tokens[counts[slots] >= 3], return_counts=True)
                    return tokens[seen >= 3], seen[seen >= 3]

                frequent = []
                for row, found in _sets(batch.column("text"), self.size):
                    node[row], size[row] = _node(found), len(found)
                    held.append(found)
                    many += len(found)
                    if many > 2_000_000:
                        frequent.append(common())
                        held, many = [], 0
                frequent.append(common())
                tokens, seen = (np.concatenate(x) for x in zip(*frequent, strict=True))
                absent = lambda count, kind: pa.nulls(count, kind)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(node, mask=size == 0), pa.array(size), absent(n, pa.int64()), absent(n, pa.int64())],
                    ["doc_id", "node", "size", "token", "seen"],
                )
                if len(tokens):
                    none = absent(len(tokens), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [none, none, none, pa.array(tokens), pa.array(seen)], ["doc_id", "node", "size", "token", "seen"]
                    )

        return docs.select("doc_id", "text").mapInArrow(
            find, "doc_id long, node long, size long, token long, seen long"
        )

    def looked_up(self, docs: DataFrame, frequent: pd.DataFrame, only: np.ndarray | None = None) -> DataFrame:
        """``token``, ``node`` and ``size`` for the first part of every set; with ``only``, for tokens in that table."""
        spark = docs.sparkSession
        order = frequent.sort_values("token")
        known = spark.sparkContext.broadcast((order["token"].to_numpy(np.int64), order["seen"].to_numpy(np.int64), only))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens, seen, table = known.value
            for batch in batches:
                out: list[tuple[np.ndarray, int, int]] = []
                for _, found in _sets(batch.column("text"), self.size):
                    first = found
                    if len(tokens):
                        at = np.minimum(np.searchsorted(tokens, found), len(tokens) - 1)
                        rare = np.where(tokens[at] == found, seen[at], 0)
                        if rare.any():
                            first = found[np.argsort(rare, kind="stable")]
                    first = first[: self.lookups(len(found))]
                    if table is not None:
                        first = first[_in_table(table, first)]
                    if len(first):
                        out.append((first, _node(found), len(found)))
                if out:
                    reach = [len(f) for f, _, _ in out]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([f for f, _, _ in out])),
                         pa.array(np.repeat(np.array([n for _, n, _ in out]), reach)),
                         pa.array(np.repeat(np.array([s for _, _, s in out]), reach))],
                        ["token", "node", "size"],
                    )

        return docs.select("text").mapInArrow(find, "token long, node long, size long")

    def sets(self, docs: DataFrame, wanted: np.ndarray) -> DataFrame:
        """``doc_id``, and its whole set as sorted 64-bit numbers, for ids in the bit table ``wanted``."""
        table = docs.sparkSession.sparkContext.broadcast(wanted)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
                batch = batch.filter(pa.array(_in_table(table.value, ids)))
                rows = list(_sets(batch.column("text"), self.size))
                ids = batch.column("doc_id").take(pa.array([r for r, _ in rows], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([s.tobytes() for _, s in rows], pa.binary())], ["doc_id", "members"]
                )

        return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, members binary")

    def similar(self, both: np.ndarray, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray:
        """Whether sets of ``a`` and ``b`` shingles with ``both`` in common are linked."""
        return 100 * both >= self.percent * (a + b - both)

    def check_pairs(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` whose whole sets ``left`` and ``right`` are similar."""

        def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = []
                for x, y in zip(batch.column("left"), batch.column("right"), strict=True):
                    x, y = (np.frombuffer(v.as_buffer(), np.int64) for v in (x, y))
                    both = len(x) + len(y) - len(np.union1d(x, y))
                    keep.append(bool(self.similar(both, len(x), len(y))))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

        return pairs.select("a", "b", "left", "right").mapInArrow(check, "a long, b long")

    def check_group(self, queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        """Links between nodes of different components: enough of them to join the same ones.

        The shingles of all members are the group's union; a query that cannot reach the
        least overlap with it is not compared with any member.
        """
        links: list[tuple[int, int]] = []
        if len(queries) and len(members):
            held = [np.frombuffer(m, np.int64) for m in members["members"]]
            union, place = np.unique(np.concatenate(held), return_inverse=True)
            size = np.array([len(m) for m in held])
            rows = np.repeat(np.arange(len(held)), size)
            by_shingle = np.argsort(place, kind="stable")
            edges = np.searchsorted(place[by_shingle], np.arange(len(union) + 1))
            rows = rows[by_shingle]
            component = members["component"].to_numpy()
            joined: dict[int, int] = {}

            def root(c: int) -> int:
                while joined.get(c, c) != c:
                    c = joined[c]
                return c

            for node, own, data in zip(queries["node"], queries["component"], queries["members"], strict=True):
                query = np.frombuffer(data, np.int64)
                at = np.minimum(np.searchsorted(union, query), len(union) - 1)
                at = at[union[at] == query]
                if len(at) < self.partner(len(query)):
                    continue
                both = np.bincount(np.concatenate([rows[edges[i] : edges[i + 1]] for i in at]), minlength=len(held))
                for m in np.flatnonzero(self.similar(both, size, len(query)) & (component != own)):
                    x, y = root(int(own)), root(int(component[m]))
                    if x != y:
                        joined[max(x, y)] = min(x, y)
                        links.append((int(own), int(component[m])))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    def components(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``n_shingles`` and ``component_id``, the smallest linked ``doc_id``, per document.

        Needs ``doc_id`` and ``text``. Links reach on: a document belongs with all that
        its partners are linked to. A text with fewer words than a shingle has one
        shingle of all its words; a null text, or one without words, is linked with
        nothing. Repeated rows are equal documents. Rows without a ``doc_id`` belong with
        equal texts and form no other links.
        """
        spark = docs.sparkSession

        def stored(df: DataFrame, name: str) -> Callable[[], DataFrame]:
            path = scratch_path(spark, name)
            df.write.parquet(path)
            return lambda: spark.read.parquet(path)

        found = stored(self.nodes(docs), "sets")
        frequent = (
            found().where("token is not null").groupBy("token").agg(F.sum("seen").alias("seen"))
            .orderBy(F.desc("seen"), "token").limit(FREQUENT).toArrow().to_pandas()
        )
        documents = found().where("token is null").select("doc_id", "node", "size")
        first = documents.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))

        # Shingles that two nodes or more look up.
        met = self.looked_up(docs, frequent).groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high"))
        met = stored(met.where("low < high").select("token"), "met")
        again = self.looked_up(docs, frequent, _bit_table(met(), "token")).distinct().join(met(), "token")
        postings = stored(again, "postings")
        enough = self.least_shared(F.col("size"))
        active = stored(
            postings().groupBy("node", "size").count().where(F.col("count") >= enough)
            .join(first.where("doc_id is not null"), "node").select("node", "doc_id", "size", "count"), "active",
        )
        members = self.sets(docs, _bit_table(active(), "doc_id")).join(
            active().select("node", "doc_id"), "doc_id"
        ).dropDuplicates(["doc_id"]).select("node", "members")
        members = stored(members, "members")
        # Stored with their counts, as every later step needs both.
        postings = stored(postings().join(active().select("node", "count"), "node"), "active-postings")

        # The node with the fewest shingles of its own is the family's centre.
        own = F.round(1 - F.col("count") / F.col("size"), 3)
        centre = postings().groupBy("token").agg(F.min(F.struct(own.alias("own"), "node")).getField("node").alias("centre"))
        near = (
            postings().join(centre, "token").where("node <> centre").groupBy("node", "size", "centre").count()
            .where(F.col("count") >= enough).groupBy("node").agg(F.max(F.struct("count", "centre"))["centre"].alias("centre"))
        )
        near = stored(near, "near")
        pairs = near().select(F.col("node").alias("a"), F.col("centre").alias("b"))
        sets = lambda key, name: members().select(F.col("node").alias(key), F.col("members").alias(name))
        linked = stored(self.check_pairs(pairs.join(sets("a", "left"), "a").join(sets("b", "right"), "b")), "linked")
        joined = stored(connected_components(linked()), "joined")

        grouped = stored(self.groups(active(), near(), joined()), "groups")
        opened = stored(self.open_groups(postings(), grouped()), "opened")
        further = self.search_groups(opened, grouped, members)
        component = connected_components(linked().union(further))
        return self.label(documents, first, component)

    def least_shared(self, size: Column) -> Column:
        """``shared(partner(size))`` as a column: what a set must share with any similar one's first part."""
        return 1 + F.floor(F.floor((size * self.percent + 99) / 100) / 25)

    def groups(self, active: DataFrame, near: DataFrame, joined: DataFrame) -> DataFrame:
        """A ``component`` so far and a ``group`` of about ``GROUP_NODES`` similar nodes for every active node.

        Large components fill groups of their own; what is left of a family is grouped
        by the component of the node that it was compared with.
        """
        own = active.select("node", "size").join(joined, "node", "left").select(
            "node", "size", F.coalesce("component", "node").alias("component")
        )
        centre = near.join(joined.select(F.col("node").alias("centre"), "component"), "centre", "left").select(
            "node", F.coalesce("component", "centre").alias("family")
        )
        counts = own.groupBy("component").agg(F.count("*").alias("held"))
        large = F.col("held") >= GROUP_NODES // 4
        rows = own.join(centre, "node", "left").join(counts, "component").select(
            "node", "size", "component", large.alias("large"),
            F.when(large | (F.col("held") > 1), F.col("component")).otherwise(F.coalesce("family", "component")).alias("family"),
        )
        sizes = rows.groupBy("large", "family").agg(F.ceil(F.count("*") / GROUP_NODES).alias("blocks"))
        return rows.join(sizes, ["large", "family"]).select(
            "node", "size", "component",
            F.xxhash64("large", "family", F.pmod(F.xxhash64("node"), "blocks")).alias("group"),
        )

    def open_groups(self, postings: DataFrame, grouped: DataFrame) -> DataFrame:
        """The groups in which a node may find a link to another component.

        Of two groups, only the first one's nodes search the other.
        """
        rows = postings.select("token", "node").join(grouped, "node")
        union = rows.groupBy("token", "group").agg(
            F.min("component").alias("low"), F.max("component").alias("high")
        ).withColumnRenamed("group", "other")
        # Shingles that only one component looks up cannot lead to another.
        everywhere = Window.partitionBy("token")
        mixed = union.select("*", F.min("low").over(everywhere).alias("l"), F.max("high").over(everywhere).alias("h")).where("l < h")
        shared = rows.join(mixed.drop("l", "h"), "token").where(
            "group <= other and (low <> component or high <> component)"
        )
        return shared.groupBy("node", "size", "other").count().where(
            F.col("count") >= self.least_shared(F.col("size"))
        ).select("node", F.col("other").alias("group"))

    def search_groups(
        self, opened: Callable[[], DataFrame], grouped: Callable[[], DataFrame], members: Callable[[], DataFrame]
    ) -> DataFrame:
        """Links found in opened groups. Many queries of one group are dealt to several tasks."""
        parts = opened().groupBy("group").agg(F.ceil(F.count("*") / (2 * GROUP_NODES)).alias("parts"))
        queries = (
            opened().join(parts, "group").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
            .join(grouped().select("node", "component"), "node").join(members(), "node")
            .select("group", "part", "node", "component", "members")
        )
        held = (
            grouped().join(parts, "group").join(members(), "node")
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select("group", "part", "node", "component", "members")
        )
        keys = ["group", "part"]
        return queries.groupBy(keys).cogroup(held.groupBy(keys)).applyInPandas(
            lambda asking, held: self.check_group(asking, held), "a long, b long"
        )

    def label(self, documents: DataFrame, first: DataFrame, component: DataFrame) -> DataFrame:
        linked = first.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
        least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        of_node = linked.join(least, "component").select("node", "component_id")
        return documents.join(of_node, "node", "left").select(
            "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
        )


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that are linked to one of a smaller ``doc_id``.

    Rows with the same ``doc_id`` are one document: they stay or go together.
    """
    found = ShingleJoin(size, percent).components(docs)
    stored = scratch_path(docs.sparkSession, "kept")
    found.where("doc_id <> component_id").select("doc_id").distinct().write.parquet(stored)
    return docs.join(docs.sparkSession.read.parquet(stored), "doc_id", "left_anti").select(
        *(F.col(f"`{c}`") for c in docs.columns)
    )
