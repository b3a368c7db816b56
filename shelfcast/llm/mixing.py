"""Mix data sources to target weights using hierarchical token budgets.

Each level of the tree is a column, usually domain, language and source. A node's budget is split
among its children by weight. Budget that a child cannot fill is redistributed to its siblings, and
only moves on to the parent's siblings once all children are at capacity. Each leaf then samples its
documents in a different seeded order per epoch until its budget is exhausted.

Only counts are shuffled. A leaf is never sorted in a single partition: a histogram of its sort keys
locates the small bucket that contains the budget cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.operators.joins import unique_column_name, lookup_join, shuffle_join
from shelfcast.sources.scratch import materialize

# Number of leading bits of a sort key that determine its range bucket.
KEY_BUCKET_BITS = 12


@dataclass(frozen=True)
class Level:
    """One level of the tree: the column that assigns documents to nodes, and the node weights.

    Weights are normalized over the siblings present in the data. A key is either a node name or
    its full path from the root as a tuple; paths take precedence. Unlisted nodes and the node for
    null values get the ``default`` weight. A weight of 0 excludes a node.
    """

    value: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            isfinite(w) and w >= 0 for w in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node identified by ``path``."""
        by_path = [
            (path == lit(list(k)), w)
            for k, w in self.weights.items()
            if type(k) is tuple
        ]
        name = element_at(path, -1)
        by_name = [(name == k, w) for k, w in self.weights.items() if type(k) is str]
        weight_cases = (
            when(condition, float(weight)) for condition, weight in by_path + by_name
        )
        return coalesce(*weight_cases, lit(float(self.default)))


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    ``total_tokens`` defaults to the size of the corpus. No document is used more than
    ``max_epochs`` times, so the mix stays under budget if the corpus is too small. ``tokens`` is
    the expression for a document's token count and defaults to counting whitespace-separated words.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0
    tokens: Column | None = None

    def __post_init__(self) -> None:
        if not self.levels or self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "a recipe needs a level, an epoch and a budget that is not negative"
            )


def compute_leaf_budgets(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each leaf's ``path``, tokens ``available`` per epoch, and token ``budget``."""
    return _allocate_leaf_budgets(
        docs.select(_document_metadata(recipe).alias("doc")).select("doc.*"), recipe
    )


def mix_sources(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Sample ``docs`` according to ``recipe``, returning each row once per epoch that uses it.

    Adds ``epoch`` (zero-based), ``sort_key`` (the order within a leaf and epoch), ``n_tokens`` and
    ``tokens_taken``. ``tokens_taken`` sums to the leaf's budget and is only less than ``n_tokens``
    when the budget runs out partway through a document. That document's text is not truncated.

    Documents with no tokens, such as null and empty texts, are never sampled. The order depends
    only on seed, epoch, id and text. Rows in a leaf with the same id and text tie: they are sampled
    together and, at the cutoff, split the remaining budget evenly, rounded up.
    """
    doc_col, path_col, cutoff_col, epoch_col = (
        unique_column_name(prefix, docs)
        for prefix in ("_doc", "_path", "_plan", "_epoch")
    )
    doc_metadata = materialize(
        docs.select(_document_metadata(recipe).alias("doc")).select("doc.*")
    )
    cutoffs = _find_leaf_cutoffs(doc_metadata.filter(col("n_tokens") > 0), recipe).toDF(
        path_col, cutoff_col
    )
    with_cutoffs = lookup_join(
        docs.withColumn(path_col, _path(recipe)),
        cutoffs,
        [path_col],
        spread_by="doc_id",
        how="inner",
    ).withColumn(doc_col, _document_metadata(recipe))

    last_epoch = col(cutoff_col)["epoch"]
    epoch = col(epoch_col)
    n_tokens = col(doc_col)["n_tokens"]
    sort_key = _sort_key(col(doc_col)["identity"], epoch, recipe.seed)
    is_before_cutoff = (epoch < last_epoch) | (sort_key < col(cutoff_col)["key"])
    tokens_taken = when(is_before_cutoff, n_tokens).otherwise(
        least(n_tokens, col(cutoff_col)["rest"])
    )

    last_epoch_key = _sort_key(col(doc_col)["identity"], last_epoch, recipe.seed)
    n_epochs = last_epoch + (last_epoch_key <= col(cutoff_col)["key"]).cast("int")
    epochs = when((n_epochs > 0) & (n_tokens > 0), sequence(lit(0), n_epochs - 1))
    output_columns = {
        "epoch": epoch,
        "sort_key": sort_key,
        "n_tokens": n_tokens,
        "tokens_taken": tokens_taken,
    }
    sampled = with_cutoffs.withColumn(epoch_col, explode(epochs))
    return sampled.withColumns(output_columns).drop(
        doc_col, path_col, cutoff_col, epoch_col
    )


def _path(recipe: Recipe) -> Column:
    values = (
        col(v) if isinstance(v, str) else v
        for v in (level.value for level in recipe.levels)
    )
    return array(*(value.cast("string") for value in values))


def _document_metadata(recipe: Recipe) -> Column:
    n_tokens = (
        regexp_count("text", lit(r"\S+")) if recipe.tokens is None else recipe.tokens
    )
    return struct(
        _path(recipe).alias("path"),
        xxhash64("doc_id", "text").alias("identity"),
        greatest(n_tokens.cast("long"), lit(0)).alias("n_tokens"),
    )


def _sort_key(doc_hash: Column, epoch: Column, seed: int) -> Column:
    return xxhash64(lit(seed), epoch, doc_hash)


def _key_bucket(key: Column) -> Column:
    return shiftright(key, 64 - KEY_BUCKET_BITS)


def _allocate_leaf_budgets(doc_metadata: DataFrame, recipe: Recipe) -> DataFrame:
    leaves = materialize(
        doc_metadata.groupBy("path").agg(F.sum("n_tokens").alias("available"))
    )
    total_tokens = recipe.total_tokens
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("available")).first()[0] or 0

    # Bottom-up pass: compute each node's token capacity, ignoring excluded nodes.
    nodes_by_level = []
    nodes = leaves.select(
        "path", (col("available") * recipe.max_epochs).alias("capacity")
    )
    for depth, level in reversed(list(enumerate(recipe.levels))):
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": level.weight(col("path"))}
        ).filter((col("weight") > 0) & (col("capacity") > 0))
        nodes_by_level.append(nodes)
        nodes = nodes.groupBy("parent").sum("capacity").toDF("path", "capacity")

    # Top-down pass: split each node's budget among its children.
    budgets = _allocate_sibling_budgets(
        nodes_by_level.pop().withColumn("pool", lit(total_tokens).cast("long"))
    )
    for nodes in reversed(nodes_by_level):
        parent_budgets = budgets.toDF("parent", "pool")
        budgets = _allocate_sibling_budgets(
            shuffle_join(nodes, parent_budgets, ["parent"])
        )
    return shuffle_join(leaves, budgets, ["path"], "left").fillna(0, ["budget"])


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``pool`` by ``weight`` into integer budgets capped at ``capacity``.

    A parent may have millions of children, such as web hosts, so they are never gathered in a
    single task. Siblings with equal capacity and weight are budgeted as one group, whose budget is
    then split evenly. Remainder tokens are assigned by rank in hash order, computed per bucket.
    """
    group_keys = ["parent", "pool", "capacity", "weight"]
    nodes = materialize(nodes.withColumn("stretch", _key_bucket(xxhash64("path"))))
    buckets = nodes.groupBy(*group_keys, "stretch").count()
    group_budgets = _allocate_group_budgets(
        buckets.groupBy(*group_keys).agg(F.sum("count").alias("n_nodes"))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("stretch")
    )
    buckets = shuffle_join(
        buckets.withColumn("through", cumulative_count), group_budgets, group_keys
    )
    rank = row_number().over(Window.partitionBy(*group_keys, "stretch").orderBy("path"))
    ranked = shuffle_join(
        nodes.withColumn("rank", rank), buckets, [*group_keys, "stretch"]
    )
    return ranked.select(
        "path", expr("(budget + through - rank) div n_nodes").alias("budget")
    )


def _allocate_group_budgets(groups: DataFrame) -> DataFrame:
    """Add the combined ``budget`` for each group of ``n_nodes`` siblings.

    Uses weighted max-min fair allocation. With groups sorted by capacity per unit of weight, a
    group is saturated if the remaining pool can supply it and every later group at that ratio.
    Saturated groups get their full capacity, and the others split the remainder by weight. A parent
    with t tokens has fewer than sqrt(2t) groups per distinct weight.
    """
    capacity, weight = (col(name) * col("n_nodes") for name in ("capacity", "weight"))
    parent_budget = col("pool")
    sibling_window = Window.partitionBy("parent").orderBy(
        capacity / weight, "capacity", "weight"
    )
    preceding_frame = sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_frame = sibling_window.rowsBetween(Window.unboundedPreceding, 0)
    full_frame = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_over(value: Column, frame: Window) -> Column:
        return coalesce(F.sum(value).over(frame), lit(0))

    remaining_weight = sum_over(weight, full_frame) - sum_over(weight, preceding_frame)
    required_budget = (
        sum_over(capacity, preceding_frame) + capacity / weight * remaining_weight
    )
    groups = groups.withColumn("exhausted", required_budget <= parent_budget)

    is_saturated = col("exhausted")
    remaining_budget = parent_budget - sum_over(
        when(is_saturated, capacity), full_frame
    )

    def compute_allocation(frame: Window) -> Column:
        unsaturated_weight = when(~is_saturated, weight)
        fraction = try_divide(
            sum_over(unsaturated_weight, frame),
            sum_over(unsaturated_weight, full_frame),
        )
        return F.round(remaining_budget * fraction).cast("long")

    allocation = least(
        capacity,
        compute_allocation(cumulative_frame) - compute_allocation(preceding_frame),
    )
    return groups.withColumn(
        "budget", when(is_saturated, capacity).otherwise(allocation)
    )


def _find_leaf_cutoffs(doc_metadata: DataFrame, recipe: Recipe) -> DataFrame:
    """Find each leaf's cutoff: last ``epoch``, last sort ``key`` and remaining budget ``rest``."""
    budgets = _allocate_leaf_budgets(doc_metadata, recipe).filter(col("budget") > 0)
    last_epoch = expr("(budget - 1) div available")
    last_epoch_budget = col("budget") - last_epoch * col("available")
    last_epochs = budgets.select(
        "path", last_epoch.cast("int").alias("epoch"), last_epoch_budget.alias("wanted")
    )
    keyed = lookup_join(
        doc_metadata,
        materialize(last_epochs),
        ["path"],
        spread_by="identity",
        how="inner",
    ).withColumn("key", _sort_key(col("identity"), col("epoch"), recipe.seed))
    keyed = keyed.withColumn("stretch", _key_bucket(col("key")))

    cutoff_buckets = materialize(
        _find_budget_cutoff(keyed, "stretch").select("path", "stretch", "wanted")
    )
    cutoff_candidates = lookup_join(
        keyed.drop("wanted"),
        cutoff_buckets,
        ["path", "stretch"],
        spread_by="identity",
        how="inner",
    )
    remaining_per_row = ceil(col("wanted") / col("n_rows")).alias("rest")
    return materialize(
        _find_budget_cutoff(cutoff_candidates, "key").select(
            "path", struct("epoch", "key", remaining_per_row)
        )
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's cumulative token count reaches ``wanted``.

    In the result, ``wanted`` is the budget remaining for the rows with that value.
    """
    histogram = df.groupBy("path", "epoch", "wanted", order_col).agg(
        F.sum("n_tokens").alias("n_tokens"), count("*").alias("n_rows")
    )
    cumulative_tokens = F.sum("n_tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    )
    histogram = histogram.withColumn(
        "wanted", col("wanted") - cumulative_tokens + col("n_tokens")
    )
    return histogram.filter(col("wanted").between(1, col("n_tokens")))
