"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Candidate pairs come from R-trees over count vectors (`count_tree`) and are verified against the
shingle sets. The corpus does not fit in one tree, so a tree is built for each block of a *cell*:
the sets that have a given shingle in their prefix (their rarest shingles). Matching sets always
share a cell, by the prefix filtering principle of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). A cell whose sets all share an earlier cell is pruned before any
vectors are copied to it.

A document's shingle set contains its distinct n-grams of `width` words, with ASCII letters
lowercased. A shorter text has a single shingle of all its words. A null text or one without words
has no shingles and matches nothing. Shingles are identified by 62-bit hashes and sets by 64-bit
hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    array_prepend,
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from roadlens.llm.cells import PAIR_SCHEMA, POINT_SCHEMA, CellSearch
from roadlens.llm.corpus import filter_by_keys
from roadlens.llm.count_tree import meets_jaccard_threshold
from roadlens.llm.shingles import (
    filter_candidate_sets,
    map_with_shingle_frequencies,
    build_shingle_sets,
)
from roadlens.operators.components import with_connected_components
from roadlens.operators.lookup import lookup_join
from roadlens.operators.projection import with_expensive_columns
from roadlens.sources.scratch import pin

_POINT_COLUMNS = ("set_id", "size", "counts")


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    `groups` is the count vector length and `block` is the number of points per tree. Neither
    affects the result.
    """

    threshold: float = 0.8
    width: int = 5
    groups: int = 256
    block: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` for each input row.

        `component_id` is the smallest id in the document's connected component.

        A first pass pairs each set with one likely match, which collapses near-duplicate clusters
        of any size. The exhaustive pass then compares only sets in different components.

        Rows with duplicate ids each produce an output row. Rows with a null id are excluded from
        matching and get a null component.
        """
        doc_sets = pin(build_shingle_sets(docs, self.width))
        distinct_sets = _get_distinct_sets(doc_sets)
        candidate_sets = self._open_sets(docs, distinct_sets)
        points = pin(self._points(candidate_sets))

        seed_edges = pin(self._verified(self._likely_pairs(points), candidate_sets))
        seed_components = with_connected_components(
            candidate_sets.select("set_id", "doc_id"),
            "doc_id",
            _select_endpoints(seed_edges),
            "part",
        )
        labelled_points = points.join(seed_components.drop("doc_id"), "set_id")
        remaining_edges = pin(
            self._verified(self._pairs_across_parts(labelled_points), candidate_sets)
        )

        edges = seed_components.select("doc_id", "part").union(
            _select_endpoints(remaining_edges)
        )
        set_components = with_connected_components(
            distinct_sets, "doc_id", edges, "component_id"
        )
        joined = lookup_join(
            doc_sets, set_components.select("set_id", "component_id"), ["set_id"]
        )
        component_id = when(
            col("doc_id").isNotNull(), coalesce("component_id", "doc_id")
        )
        return joined.select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct shingle sets, and the document-to-set mapping.

        Each set is identified by its smallest `doc_id`. Pairs have `class_a` < `class_b` and their
        `similarity`. The mapping has `doc_id` and `class_id`, which is null for documents with a
        null id or no words.
        """
        doc_sets = pin(build_shingle_sets(docs, self.width))
        distinct_sets = _get_distinct_sets(doc_sets)
        candidate_sets = self._open_sets(docs, distinct_sets)
        points = pin(self._points(candidate_sets)).withColumn("part", col("set_id"))
        class_lookup = distinct_sets.select("set_id", col("doc_id").alias("class_id"))
        class_id = when(col("doc_id").isNotNull(), col("class_id")).alias("class_id")
        membership = lookup_join(doc_sets, class_lookup, ["set_id"]).select(
            "doc_id", class_id
        )
        return (
            self._verified(self._pairs_across_parts(points), candidate_sets),
            membership,
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping the rows with each component's smallest id and all columns."""
        duplicates = self.components(docs).where(col("component_id") < col("doc_id"))
        return filter_by_keys(docs, duplicates.select("doc_id"), "left_anti")

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def _cells(self) -> CellSearch:
        return CellSearch(self._ratio, self.groups)

    def _open_sets(self, docs: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        candidate_sets = pin(
            filter_candidate_sets(docs, distinct_sets, self.width, self._ratio)
        )
        row_count, distinct_count = candidate_sets.agg(
            count("*"), count_distinct("set_id")
        ).first()
        if row_count == distinct_count:
            return candidate_sets
        # Duplicate sets can only come from rows that share a doc_id.
        agg_exprs = F.min("doc_id").alias("doc_id"), any_value("shingles").alias(
            "shingles"
        )
        return pin(candidate_sets.groupBy("set_id", "size").agg(*agg_exprs))

    def _points(self, sets: DataFrame) -> DataFrame:
        """Compute each set's count vector and cells from the shingles it shares with other sets."""
        points = map_with_shingle_frequencies(sets, self._cells.as_points, POINT_SCHEMA)
        return points.where(size("prefix") > 0)

    def _likely_pairs(self, points: DataFrame) -> DataFrame:
        """Pair each set with its best candidate, ranked by similarity upper bound.

        Candidates are the sets with the same MinHash and a higher `typical` rank. Large cells are
        split into blocks, and the cell's most typical set (the hub) is replicated to every block:
        when many texts are edits of one original, the hub is that original.
        """
        entries = points.select(
            *_POINT_COLUMNS, "typical", explode("seeds").alias("cell")
        )
        cells = entries.groupBy("cell").agg(
            count("*").alias("members"), F.max(struct("typical", "set_id")).alias("hub")
        )
        num_blocks = ceil(col("members") / self.block)
        is_hub = col("set_id") == col("hub.set_id")
        block_id = explode(
            when(is_hub, _all_blocks(num_blocks)).otherwise(
                array(_assigned_block(num_blocks))
            )
        )
        cell_entries = lookup_join(
            entries, cells.where(col("members") > 1), ["cell"], "inner"
        )
        tasks = cell_entries.select(
            "cell", block_id.alias("number"), *_POINT_COLUMNS, "typical"
        )
        return _in_blocks(tasks, "cell", "number").mapInArrow(
            self._cells.best_partners, PAIR_SCHEMA
        )

    def _pairs_across_parts(self, points: DataFrame) -> DataFrame:
        """Return all pairs from different components (`part`) whose bound meets the threshold."""
        prefix_with_previous = arrays_zip(
            "prefix", array_prepend("prefix", lit(None)).alias("before")
        )
        entries = (
            points.select(
                *_POINT_COLUMNS,
                "part",
                "asking",
                posexplode(prefix_with_previous).alias("rank", "link")
            )
            .select("*", col("link.prefix").alias("cell"), "link.before")
            .dropna(subset="cell")
            .withColumn("asks", col("rank") < col("asking"))
        )
        cells = _deduplicate_cells(
            _prune_redundant_cells(pin(_find_mixed_cells(entries)), entries)
        )
        cell_entries = lookup_join(entries, cells, ["cell"], "inner")

        # Avoid comparing a cell's largest component with itself: its sets query only the other
        # components, while the other components query every set in the cell.
        is_main = col("part") == col("main_part")
        other_tasks = self._tasks(
            0, "other_askers", col("asks") & ~is_main, "members", lit(True)
        )
        main_tasks = self._tasks(
            1, "main_askers", col("asks") & is_main, "others", ~is_main
        )
        tasks = cell_entries.select(
            "cell", inline(concat(other_tasks, main_tasks)), *_POINT_COLUMNS, "part"
        )
        blocks = _in_blocks(tasks, "cell", "grid", "query_block", "tree_block")
        return blocks.mapInArrow(self._cells.pairs_apart, PAIR_SCHEMA)

    def _tasks(
        self,
        grid_id: int,
        query_count_col: str,
        should_query: Column,
        point_count_col: str,
        should_index: Column,
    ) -> Column:
        """Return an entry's task assignments in the cross product of query and tree blocks."""
        num_query_blocks, num_tree_blocks = (
            ceil(col(name) / self.block) for name in (query_count_col, point_count_col)
        )

        def build_task(
            query_block: Column, tree_block: Column, is_query: bool
        ) -> Column:
            return struct(
                lit(grid_id).alias("grid"),
                query_block.alias("query_block"),
                tree_block.alias("tree_block"),
                lit(is_query).alias("is_query"),
            )

        tree_blocks = _all_blocks(num_tree_blocks, should_query)
        query_blocks = _all_blocks(num_query_blocks, should_index)
        return concat(
            transform(
                tree_blocks,
                lambda block_id: build_task(
                    _assigned_block(num_query_blocks), block_id, True
                ),
            ),
            transform(
                query_blocks,
                lambda block_id: build_task(
                    block_id, _assigned_block(num_tree_blocks), False
                ),
            ),
        )

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Keep the candidate pairs that meet the threshold, keyed by each set's smallest doc_id."""
        joined = pairs = pin(pairs.distinct())
        set_ids = pairs.select(explode(array("a", "b")).alias("set_id")).distinct()
        set_lookup = pin(
            filter_by_keys(sets, set_ids).select("set_id", struct("*").alias("set"))
        )
        for side in "ab":
            keyed_pairs, join_keys = (
                df.withColumnRenamed(side, "set_id") for df in (joined, pairs)
            )
            matched = lookup_join(
                keyed_pairs, set_lookup, ["set_id"], "inner", skewed_like=join_keys
            )
            joined = matched.drop("set_id").withColumnRenamed("set", side)
        intersection_size = size(array_intersect("a.shingles", "b.shingles")).cast(
            "long"
        )
        with_overlap = with_expensive_columns(joined, {"overlap": intersection_size})
        overlap = col("overlap")
        union_size = col("a.size") + col("b.size") - overlap
        return with_overlap.where(
            meets_jaccard_threshold(overlap, union_size, self._ratio)
        ).select(
            least("a.doc_id", "b.doc_id").alias("class_a"),
            greatest("a.doc_id", "b.doc_id").alias("class_b"),
            (overlap / union_size).alias("similarity"),
        )


def _get_distinct_sets(doc_sets: DataFrame) -> DataFrame:
    """Return the distinct non-empty shingle sets, each with its smallest non-null `doc_id`."""
    valid_sets = doc_sets.where((col("size") > 0) & col("doc_id").isNotNull())
    return pin(
        valid_sets.groupBy("set_id", "size").agg(F.min("doc_id").alias("doc_id"))
    )


def _find_mixed_cells(entries: DataFrame) -> DataFrame:
    """Return the cells that span multiple components, with counts and a member hash (`roster`)."""
    component_stats = entries.groupBy("cell", "part").agg(
        count("*").alias("members"),
        count_if("asks").alias("askers"),
        bit_xor(xxhash64("set_id", "asks")).alias("roster"),
    )
    cells = component_stats.groupBy("cell").agg(
        F.max(struct("members", "askers", "part")).alias("main"),
        F.sum("members").alias("members"),
        F.sum("askers").alias("askers"),
        bit_xor("roster").alias("roster"),
    )
    return cells.select(
        "cell",
        "roster",
        "members",
        col("main.part").alias("main_part"),
        col("main.askers").alias("main_askers"),
        (col("members") - col("main.members")).alias("others"),
        (col("askers") - col("main.askers")).alias("other_askers"),
    ).where((col("others") > 0) & (col("askers") > 0))


def _prune_redundant_cells(cells: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop cells whose sets all belong to the cell's most common predecessor (`before`).

    All prefixes use the same ordering, so those sets were already compared in the earlier cell, and
    any set that queries this cell also queried that one. A passage shared by many texts therefore
    costs about one cell instead of one per shingle.
    """
    projected = entries.select("cell", "set_id", "before")
    members = pin(lookup_join(projected, cells.select("cell"), ["cell"], "left_semi"))
    predecessor_counts = (
        members.dropna(subset="before").groupBy("cell", "before").count()
    )
    top_predecessors = predecessor_counts.groupBy("cell").agg(
        F.max(struct("count", "before"))["before"].alias("earlier")
    )
    earlier_members = members.select("set_id", col("cell").alias("earlier"))
    unmatched = lookup_join(members, top_predecessors, ["cell"]).join(
        earlier_members, ["set_id", "earlier"], "left_anti"
    )
    return cells.join(unmatched.select("cell").distinct(), "cell")


def _deduplicate_cells(cells: DataFrame) -> DataFrame:
    """Keep one cell from each group with the same member hash and statistics."""
    return pin(
        cells.groupBy(cells.columns[1:]).agg(F.min("cell").alias("cell")).drop("roster")
    )


def _in_blocks(entries: DataFrame, *key: str) -> DataFrame:
    """Replace the `key` columns with a hashed `block` id, then repartition and sort by it."""
    with_block_id = entries.withColumn("block", xxhash64(*key)).drop(*key)
    return with_block_id.repartition("block").sortWithinPartitions("block")


def _assigned_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("cell", "set_id"), num_blocks)


def _all_blocks(num_blocks: Column, condition: Column | bool = True) -> Column:
    """Return an array of all block ids, or an empty array where `condition` is false."""
    return when(
        (num_blocks > 0) & condition, sequence(lit(0), num_blocks - 1)
    ).otherwise(array())


def _select_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select("class_a", "class_b")
