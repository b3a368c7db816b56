"""An exact self-join on the Jaccard similarity of word shingles, using T-occurrence search.

Text is tokenized on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
of distinct shingles, or by a single shingle of all its words if it is too short. Null and blank
texts have an empty set and never match. Two documents are linked when their similarity is at or
above the threshold. Shingles are compared by their 64-bit hashes.

1. Deduplicate identical shingle sets, using the smallest document id as the representative.
2. Use the corpus-wide posting lists to prune sets that share too few shingles to have a link.
3. Group sets of equal size that differ only in shingles unique to them, such as form letters with
   serial numbers. These variants have the same overlap with every other set, so clustering only
   searches for one template per group.
4. Partition the sets into index shards of bounded size, co-locating most similar sets. Each set is
   indexed as a member of its home shard. It also probes, as a visitor, every later shard with a
   member that shares one of its short posting lists. Linked sets always share a list that is short
   for both, so each linked pair is found in exactly one shard.
5. Run a DivideSkip search for each member and visitor of a shard, one at a time. Shards with many
   visitors are replicated across tasks, and the visitors are split among the replicas.

Results are never truncated. Runtime is linear in the number of exact duplicates and template
variants. Distinct templates that are all similar to each other are spread over many shards and take
time proportional to their link count, but the work per task stays bounded.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import batched, chain, groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.components import connected_components
from shelfcast.llm.divide_skip import InvertedIndex
from shelfcast.llm.documents import quoted_columns, deduplicate_by_id
from shelfcast.llm.shingle_index import (
    Similarity,
    min_overlap,
    find_candidate_sets,
    summarize_shingle_sets,
)
from shelfcast.operators.joins import (
    lookup_join,
    shuffle_join,
    get_shuffle_partitions,
    with_group_aggregates,
)
from shelfcast.sources.scratch import materialize

# A shard's load is its posting count plus a fixed overhead per set.
SHARD_LOAD = 200_000
LOAD_PER_SET = 100

ROWS_PER_BATCH = 50_000


class JaccardJoin:
    """Find near-duplicate documents in a corpus with a Jaccard similarity self-join.

    Rows with a null id are ignored, and duplicate ids count once (see ``deduplicate_by_id``).
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        shard_load: int = SHARD_LOAD,
    ) -> None:
        self._ratio = similarity.ratio
        self._shard_load = shard_load
        texts = deduplicate_by_id(docs)
        summaries = materialize(summarize_shingle_sets(texts, similarity))
        self._copies = _copies(summaries.drop("watched"))
        distinct_sets = self._copies.where(
            (col("doc_id") == col("representative")) & (col("n_shingles") > 0)
        )
        self._listed = materialize(
            find_candidate_sets(texts, summaries, distinct_sets, similarity)
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative`` for each document.

        The representative is the smallest id among documents with the same shingle set.
        """
        return self._copies.select("doc_id", "n_shingles", "representative")

    def links(self) -> DataFrame:
        """Return all linked pairs of representatives with their ``jaccard`` similarity.

        Each pair is ordered so that ``doc_id`` is less than ``partner_id``.
        """
        threshold = self._ratio

        def find_pairs(rows: Iterable[tuple]) -> Iterator[tuple]:
            shard = _Shard(threshold)
            for row, matches, similarities in shard.answer(rows):
                for partner_id, jaccard in zip(
                    shard.members["doc_id"][matches], similarities
                ):
                    yield *sorted([row.doc_id, partner_id]), jaccard

        return self._per_shard(
            self._listed, find_pairs, "doc_id long, partner_id long, jaccard double"
        )

    def classes(self) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and ``n_links`` for each document.

        ``component_id`` is the smallest id in the connected component. ``n_links`` counts linked
        documents, including exact duplicates. Shards emit only link counts and a spanning forest
        instead of every pair.
        """
        variants = _assign_templates(self._listed, self._ratio)
        template_counts = variants.where(col("doc_id") == col("template")).select(
            "doc_id", "n_copies"
        )
        templates = shuffle_join(
            self._listed.drop("n_copies"), template_counts, ["doc_id"]
        )
        linked_sets = lookup_join(
            variants,
            self._template_classes(templates),
            ["template"],
            spread_by="doc_id",
        ).select(
            col("doc_id").alias("representative"),
            coalesce("component_id", "template").alias("component_id"),
            (col("n_inner_links") + coalesce("n_links", lit(0))).alias("n_links"),
        )

        # Variants with no links, within or outside their template, remain separate components.
        linked_sets = linked_sets.where(col("n_links") > 0)
        return lookup_join(
            self._copies,
            materialize(linked_sets),
            ["representative"],
            spread_by="doc_id",
        ).select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "representative").alias("component_id"),
            (col("n_copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
        )

    def _template_classes(self, templates: DataFrame) -> DataFrame:
        """Return ``n_links`` and ``component_id`` for each linked ``template``.

        ``component_id`` is null when the template is the root of its component.
        """
        threshold = self._ratio
        forest_edges = materialize(
            self._per_shard(
                templates,
                lambda rows: _spanning_forest(_Shard(threshold), rows),
                "template long, partner_id long, n_links long",
            )
        )
        components = connected_components(forest_edges.select("template", "partner_id"))
        return materialize(
            shuffle_join(
                forest_edges.groupBy("template").agg(F.sum("n_links").alias("n_links")),
                components.withColumnRenamed("doc_id", "template"),
                ["template"],
                "left",
            )
        )

    def _per_shard(
        self,
        sets: DataFrame,
        process_shard: Callable[[Iterable], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        """Shard ``sets`` and apply ``process_shard`` to the queries of each shard replica."""

        def process_partition(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows = chain.from_iterable(
                frame.itertuples(index=False) for frame in frames
            )
            shards = groupby(rows, attrgetter("shard", "replica"))
            output_rows = chain.from_iterable(
                process_shard(queries) for _, queries in shards
            )
            for batch in batched(output_rows, ROWS_PER_BATCH):
                yield pd.DataFrame(batch)

        sharded_sets = _assign_shards(sets, self._shard_load)
        return _searches(sharded_sets, self._shard_load / LOAD_PER_SET).mapInPandas(
            process_partition, schema
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each cluster of linked documents.

    Rows with a null id or no words are kept. Rows that share an id are kept or dropped together.
    """
    clusters = JaccardJoin(docs, similarity).classes()
    duplicate_ids = materialize(
        clusters.where(col("doc_id") != col("component_id")).select("doc_id")
    )
    deduplicated = lookup_join(
        docs, duplicate_ids, ["doc_id"], spread_by="text", how="left_anti"
    )
    return deduplicated.select(quoted_columns(docs))


def _copies(summaries: DataFrame) -> DataFrame:
    """Add the smallest id and the count of documents that share each non-empty shingle set."""
    digest = when(col("n_shingles") > 0, col("digest")).otherwise(col("doc_id"))
    return materialize(
        with_group_aggregates(
            summaries.withColumn("digest", digest),
            ["n_shingles", "digest"],
            spread_by="doc_id",
            representative=(F.min, "doc_id"),
            n_copies=(F.sum, lit(1)),
        )
    )


def _assign_templates(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set a ``template``: the smallest id with the same set size and posting lists.

    ``n_copies`` counts all documents with that template. Any two variants share exactly the
    shingles of those lists, so ``n_inner_links`` can be computed without an index search.
    """
    n_shared = aggregate(
        "weights", lit(0).cast("long"), lambda acc, weight: acc + weight
    )
    keyed = candidates.withColumns({"digest": xxhash64("lists"), "n_shared": n_shared})
    grouped = with_group_aggregates(
        keyed.select("doc_id", "n_copies", "n_shingles", "n_shared", "digest"),
        ["n_shingles", "n_shared", "digest"],
        spread_by="doc_id",
        template=(F.min, "doc_id"),
        n_documents=(F.sum, "n_copies"),
    )
    union_size = 2 * col("n_shingles") - col("n_shared")
    meets_threshold = (
        col("n_shared") * threshold.denominator >= union_size * threshold.numerator
    )
    n_inner_links = when(
        meets_threshold, col("n_documents") - col("n_copies")
    ).otherwise(0)
    variants = grouped.select("doc_id", "template", "n_documents", n_inner_links)
    return materialize(variants.toDF("doc_id", "template", "n_copies", "n_inner_links"))


def _assign_shards(candidates: DataFrame, shard_load: int) -> DataFrame:
    """Assign each set a ``home`` shard.

    Shards are ordered by anchor load, so small groups probe large ones rather than the reverse.
    """
    with_load = with_group_aggregates(
        candidates,
        ["anchor"],
        spread_by="doc_id",
        load=(F.sum, size("lists") + LOAD_PER_SET),
    )
    salt = pmod(xxhash64("doc_id"), ceil(col("load") / shard_load))
    home_shard = struct("load", xxhash64("anchor", salt).alias("shard"))
    return materialize(with_load.withColumn("home", home_shard).drop("anchor", "load"))


def _searches(sets: DataFrame, max_visitors: float) -> DataFrame:
    """Build a query row for each set and target shard replica, sorting members before visitors."""
    short_postings = sets.select(
        "doc_id", "home", explode(F.slice("lists", 1, "n_short")).alias("list")
    )
    shards_by_list = short_postings.groupBy("list").agg(
        sort_array(collect_set("home")).alias("homes")
    )
    shards_by_list = materialize(shards_by_list.where(size("homes") > 1))
    later_shards = F.filter("homes", lambda home: home > col("home"))["shard"]
    probe_targets = materialize(
        lookup_join(
            short_postings, shards_by_list, ["list"], spread_by="doc_id", how="inner"
        )
        .groupBy("doc_id")
        .agg(array_distinct(flatten(collect_set(later_shards))).alias("visits"))
    )
    shards = array_prepend(coalesce("visits", array()), col("home.shard"))
    queries = shuffle_join(sets, probe_targets, ["doc_id"], "left").select(
        posexplode(shards).alias("visit", "shard"),
        *("doc_id", "n_shingles", "n_copies", "lists", "weights"),
    )

    visitor_counts = (
        probe_targets.select(explode("visits").alias("shard")).groupBy("shard").count()
    )
    replica_counts = visitor_counts.select(
        "shard", ceil(col("count") / max_visitors).alias("n_replicas")
    )
    hot_shards = materialize(replica_counts.where(col("n_replicas") > 1))
    n_replicas = coalesce("n_replicas", lit(1))
    one_replica = array(pmod(xxhash64("shard", "doc_id"), n_replicas))
    all_replicas = sequence(lit(0), n_replicas - 1)
    replicas = when(col("visit") > 0, one_replica).otherwise(all_replicas)
    queries = lookup_join(queries, hot_shards, ["shard"], spread_by="doc_id")
    queries = queries.withColumn("replica", explode(replicas))

    # Query rows are small but expensive to process, so partitions must not be coalesced by size.
    partitioned = queries.repartition(
        get_shuffle_partitions(sets.sparkSession), "shard", "replica"
    )
    return partitioned.sortWithinPartitions("shard", "replica", "visit")


class _Shard:
    """An inverted index over one shard's members, which are stored in insertion order."""

    def __init__(self, threshold: Fraction) -> None:
        self._ratio = threshold
        self._index = InvertedIndex()
        self.members = np.zeros(
            0, [("doc_id", "i8"), ("n_shingles", "i8"), ("n_copies", "i8")]
        )

    def answer(
        self, rows: Iterable[tuple]
    ) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
        """Yield each row with the indices and similarities of the earlier members it matches.

        Only a shard's first replica reports links between members.
        """
        for row in rows:
            list_ids = row.lists.tolist()
            query_list_ids = list_ids if row.visit or not row.replica else []
            candidates, overlaps = self._index.search(
                query_list_ids, min_overlap(row.n_shingles, self._ratio)
            )
            union_sizes = (
                row.n_shingles + self.members["n_shingles"][candidates] - overlaps
            )
            is_match = (
                overlaps * self._ratio.denominator
                >= union_sizes * self._ratio.numerator
            )
            if not row.visit:
                self._index.add(list_ids, row.weights.tolist())
                member = np.array(
                    (row.doc_id, row.n_shingles, row.n_copies), self.members.dtype
                )
                self.members = np.append(self.members, member)
            yield row, candidates[is_match], overlaps[is_match] / union_sizes[is_match]


def _spanning_forest(
    shard: _Shard, rows: Iterable[tuple]
) -> Iterator[tuple[int, int, int]]:
    """Yield each linked set's id, an id in its component, and its link count within the shard."""
    roots = np.zeros(0, np.int64)
    n_links = np.zeros(0, np.int64)
    for row, matches, _ in shard.answer(rows):
        root = row.doc_id
        n_row_links = shard.members["n_copies"][matches].sum()
        if n_row_links:
            n_links[matches] += row.n_copies
            root, *other_roots = np.unique(roots[matches])
            if other_roots:
                roots[np.isin(roots, other_roots)] = root
        if not row.visit:
            roots = np.append(roots, root)
            n_links = np.append(n_links, n_row_links)
        elif n_row_links:
            yield row.doc_id, root, n_row_links
    has_links = n_links > 0
    yield from zip(
        shard.members["doc_id"][has_links], roots[has_links], n_links[has_links]
    )
