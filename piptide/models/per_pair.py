"""Train a separate gradient-boosted tree model for each pair, sharing the same Spark jobs across all pairs.

Each job trains one tree for every pair. Samples are packed into blocks, so Spark processes a few rows per pair rather
than one per day. At each tree level, blocks are grouped by pair and the splits are chosen from histograms on the
executor. A SQL expression then adds the leaf values to the scores. Binned blocks stay cached, partitioned by pair;
only scores and trees are written between jobs. No per-pair data is collected to the driver.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from piptide.functions.classes import PROBABILITY_COLUMNS
from piptide.functions.sql import aggregate, extend, project, struct
from piptide.models import histograms
from piptide.models.boosting import derivatives
from piptide.models.passes import choose_task_count
from piptide.models.quantiles import edge_ranks
from piptide.models.shards import Shard, output_schema
from piptide.models.trees import NUM_CLASSES, BoostedTrees, TreeSettings
from piptide.models.windows import SAMPLE_COLUMNS, for_each_pair
from piptide.session import configured
from piptide.sources.schemas import MODEL_FEATURES
from piptide.sources.workspace import cached, materialize, new_workspace_path

# Each pair has only a few hundred samples per year, so keep the trees small to avoid overfitting.
PAIR_TREE_SETTINGS = TreeSettings(max_depth=3, learning_rate=0.2, rounds=30)

_BLOCK_SAMPLES = 512
_BLOCK_KEY = ["pair", "block"]
_BINNED_SCHEMA = "pair STRING, block INT, y BINARY, lines BINARY, edges ARRAY<FLOAT>"
_LEVEL_SCHEMA = (
    StructType()
    .add("splits", ArrayType(IntegerType()))
    .add("leaf", ArrayType(IntegerType()))
    .add("steps", ArrayType(ArrayType(FloatType())))
)
# `splits` holds one index into the pair's bin edges per node, or this sentinel if the node does not split.
_NO_SPLIT = -1
# Fixed-point scale for leaf sums. Integer addition makes the totals independent of sample order.
_LEAF_UNIT = float(histograms.LEAF_STEPS**2)
_BLOCK_SPARK_CONF = {
    # Allow a join on (pair, block) to reuse the existing partitioning by pair.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Each block is a large row, so use small read batches to limit task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "64",
}


def _build_binned_blocks(
    df: DataFrame, scaler_df: DataFrame, window: int, num_bins: int
) -> DataFrame:
    """Pack training labels and binned features (`lines`) into blocks. Each pair's first block holds its bin `edges`."""

    def split_into_blocks(train: Shard, _: pa.Table) -> pa.Table:
        edges = np.sort(train.inputs, axis=0)[edge_ranks(len(train.inputs), num_bins)].T
        arrays = {
            "y": train.column("y").astype(np.int8),
            "lines": histograms.binned(train.inputs, edges),
        }
        offsets = range(0, len(train.inputs), _BLOCK_SAMPLES)
        key_columns = {
            "pair": train.rows["pair"][: len(offsets)],
            "block": np.arange(len(offsets), dtype=np.int32),
        }
        block_columns = {
            name: [
                array[offset : offset + _BLOCK_SAMPLES].tobytes() for offset in offsets
            ]
            for name, array in arrays.items()
        }
        edges_column = pa.array(
            [edges.ravel(), *[None] * (len(offsets) - 1)], pa.list_(pa.float32())
        )
        return pa.table(key_columns | block_columns | {"edges": edges_column})

    return materialize(
        for_each_pair(
            df,
            scaler_df,
            window,
            ["train"],
            split_into_blocks,
            StructType.fromDDL(_BINNED_SCHEMA),
        ),
        "binned",
    )


def _assign_nodes(
    binned_features: np.ndarray, num_bins: int, splits: list[int]
) -> np.ndarray:
    """Route each sample through `splits` and return its node index within the next level."""
    split_indices = np.array(splits, np.intp)
    feature_idx, edge_idx = np.divmod(split_indices.clip(0), num_bins - 1)
    edge_idx = np.where(split_indices == _NO_SPLIT, np.inf, edge_idx)
    return histograms.descend(
        binned_features, num_bins, feature_idx, edge_idx, len(splits).bit_length()
    )


def _compute_leaf_steps(
    leaf_ids: np.ndarray, derivs: np.ndarray, settings: TreeSettings
) -> list[np.ndarray | None]:
    """Compute each leaf's Newton steps from its samples' residuals and Hessians. Empty leaves get None."""
    leaf_mask = leaf_ids[:, None] == np.arange(2**settings.max_depth)
    residual_sums, hessian_sums = (
        np.rint(derivs * _LEAF_UNIT).astype(np.int64) @ leaf_mask / _LEAF_UNIT
    )
    steps = settings.step(residual_sums, hessian_sums).T.astype(np.float32)
    return [
        leaf_steps if has_samples else None
        for leaf_steps, has_samples in zip(steps, leaf_mask.any(axis=0))
    ]


def _make_level_split_aggregator(
    settings: TreeSettings, candidate_features: np.ndarray
) -> Callable[..., Column]:
    """Build an aggregate UDF over a pair's blocks that appends the best split of each next-level node to `splits`.

    At the last level, it also returns each sample's `leaf` index and the leaf values (`steps`).
    """
    num_bins = settings.bins
    level_type = to_arrow_type(_LEVEL_SCHEMA)

    def split_next_level(
        block_ids: pa.Array,
        binned_blocks: pa.Array,
        y: pa.Array,
        scores: pa.Array,
        prev_splits: pa.Array,
    ) -> pa.Scalar:
        block_order = block_ids.to_numpy().argsort()
        splits = prev_splits[0].as_py()
        labels = np.concatenate(
            [np.frombuffer(y[i].as_buffer(), np.int8) for i in block_order]
        )
        features = np.concatenate(
            [np.frombuffer(binned_blocks[i].as_buffer(), np.uint8) for i in block_order]
        )
        sample_scores = np.concatenate(
            [scores[i].values.to_numpy() for i in block_order]
        ).reshape(-1, NUM_CLASSES)
        features = features.reshape(len(labels), -1)
        derivs = derivatives(sample_scores.T.copy(), labels)

        node_ids = _assign_nodes(features, num_bins, splits)
        packed_residuals = histograms.packed(derivs[0])
        new_splits = [_NO_SPLIT] * (len(splits) + 1)
        for node_id in np.flatnonzero(np.bincount(node_ids) > 1):
            histogram = histograms.histogram(
                features[node_ids == node_id],
                num_bins,
                packed_residuals[node_ids == node_id],
            )
            if split := histograms.best_split(
                histograms.unpacked(histogram), candidate_features
            ):
                new_splits[node_id] = split.column * (num_bins - 1) + split.edge
        level = {"splits": splits + new_splits}
        if 2 * len(new_splits) == 2**settings.max_depth:
            leaf_ids = _assign_nodes(features, num_bins, level["splits"])
            level |= {
                "leaf": leaf_ids.astype(np.int32),
                "steps": _compute_leaf_steps(leaf_ids, np.array(derivs), settings),
            }
        return pa.scalar(level, level_type)

    return arrow_udf(split_next_level, _LEVEL_SCHEMA)


def with_next_tree(
    scored_df: DataFrame, settings: TreeSettings, candidate_features: np.ndarray
) -> DataFrame:
    """Train each pair's next tree and return its `splits`, its leaf `steps` and the updated scores for every block."""
    df = extend(scored_df, level=struct(splits="CAST(array() AS ARRAY<INT>)"))
    next_level = _make_level_split_aggregator(settings, candidate_features)(
        "block", "lines", "y", "scores", "level.splits"
    )
    for _ in range(settings.max_depth):
        df = df.withColumn("level", next_level.over(Window.partitionBy("pair")))
    leaf_expr = f"level.leaf[int(block * {_BLOCK_SAMPLES} + n DIV {NUM_CLASSES})]"
    scores_expr = f"transform(scores, (score, n) -> score + level.steps[{leaf_expr}][n % {NUM_CLASSES}])"
    return project(df, *_BLOCK_KEY, "level.splits", "level.steps", scores=scores_expr)


def _train_trees(
    blocks_df: DataFrame, num_features: int, settings: TreeSettings
) -> DataFrame:
    """Run all boosting rounds and return the splits and steps for each pair and `tree`."""
    spark = blocks_df.sparkSession
    num_samples = (
        aggregate(blocks_df, samples="coalesce(sum(length(y)), 0)").first().samples
    )
    num_tasks = choose_task_count(spark, num_samples * settings.max_depth)
    trees_path = new_workspace_path(spark, "trees")
    partitioned_df = blocks_df.repartition(num_tasks, "pair").sortWithinPartitions(
        "pair"
    )
    with configured(spark, _BLOCK_SPARK_CONF), cached(partitioned_df) as cached_df:
        scored_df = extend(
            cached_df, scores=f"array_repeat(0D, {NUM_CLASSES} * length(y))"
        )
        for tree_idx in range(settings.rounds):
            candidate_features = histograms.offered_inputs(
                num_features, settings.input_share, settings.seed, tree_idx
            )
            tree_df = with_next_tree(scored_df, settings, candidate_features)
            tree_df.write.parquet(f"{trees_path}/tree={tree_idx}")
            new_scores_df = (
                spark.read.schema(tree_df.schema)
                .parquet(f"{trees_path}/tree={tree_idx}")
                .select(*_BLOCK_KEY, "scores")
            )
            scored_df = cached_df.join(
                new_scores_df.repartition(num_tasks, "pair").hint("shuffle_hash"),
                _BLOCK_KEY,
            )
    return (
        spark.read.schema(f"{tree_df.schema.toDDL()}, tree INT")
        .parquet(trees_path)
        .where("block = 0")
    )


def fit_tree_nodes(
    df: DataFrame,
    scaler_df: DataFrame,
    window: int,
    settings: TreeSettings = PAIR_TREE_SETTINGS,
) -> DataFrame:
    """Train the trees and return one row per pair, `tree` and `node`, numbered as in `BoostedTrees`.

    Split nodes have a feature index (`column`) and a `threshold`; non-empty leaves have per-class `steps`.
    """
    blocks_df = _build_binned_blocks(df, scaler_df, window, settings.bins)
    trees_df = _train_trees(
        blocks_df.drop("edges"), window * len(MODEL_FEATURES), settings
    )
    split_struct = struct(node="n", split=f"nullif(split, {_NO_SPLIT})", steps="NULL")
    leaf_struct = struct(node="size(splits) + n", split="NULL", steps="own")
    explode_expr = f"inline(concat(transform(splits, (split, n) -> {split_struct}), transform(steps, (own, n) -> {leaf_struct})))"
    nodes_df = project(trees_df, "pair", "tree", explode_expr).where(
        "split IS NOT NULL OR steps IS NOT NULL"
    )
    with_edges_df = nodes_df.join(
        blocks_df.where("block = 0").select("pair", "edges").hint("merge"), "pair"
    )
    split_exprs = {
        "column": f"int(split DIV {settings.bins - 1})",
        "threshold": "edges[split]",
    }
    return project(with_edges_df, "pair", "tree", "node", "steps", **split_exprs)


def fit_per_pair(
    df: DataFrame,
    scaler_df: DataFrame,
    window: int,
    settings: TreeSettings = PAIR_TREE_SETTINGS,
) -> DataFrame:
    """Fit a model per pair and join its `nodes` to the scaler. Classes missing from a pair get a low probability."""
    nodes_expr = (
        "sort_array(collect_list(struct(tree, node, column, threshold, steps)))"
    )
    return scaler_df.join(
        aggregate(
            fit_tree_nodes(df, scaler_df, window, settings), "pair", nodes=nodes_expr
        ),
        "pair",
    )


def nodes_to_model(nodes: pa.StructArray) -> BoostedTrees:
    """Convert one pair's `nodes` to a `BoostedTrees` model."""
    table = pa.Table.from_struct_array(nodes)
    split_nodes = table.drop_columns("steps").drop_null()
    leaves = table.select(["tree", "node", "steps"]).drop_null()
    tree_ids = leaves["tree"].to_numpy()
    node_ids = leaves["node"].to_numpy()
    model = BoostedTrees.blank(
        TreeSettings(
            max_depth=int(node_ids[0] + 1).bit_length() - 1, rounds=tree_ids.max() + 1
        )
    )
    model.score[tree_ids, node_ids - model.column.shape[1]] = leaves[
        "steps"
    ].to_pylist()
    split_idx = split_nodes["tree"].to_numpy(), split_nodes["node"].to_numpy()
    model.column[split_idx], model.threshold[split_idx] = (
        split_nodes["column"].to_numpy(),
        split_nodes["threshold"].to_numpy(),
    )
    return model


def predict_per_pair(df: DataFrame, models_df: DataFrame, window: int) -> DataFrame:
    """Predict class probabilities for each sample using its pair's model. Pairs without a model are dropped."""

    def predict_pair(samples: Shard, model_table: pa.Table) -> pa.Table:
        model = nodes_to_model(model_table["nodes"][0].values)
        return samples.with_outputs(
            model.probabilities(samples.inputs), PROBABILITY_COLUMNS
        )

    schema = output_schema(project(df, *SAMPLE_COLUMNS).schema, PROBABILITY_COLUMNS)
    return for_each_pair(df, models_df, window, ["train", "test"], predict_pair, schema)
