"""Boosted regression trees for all folds, arms and seeds of a study at once.

Cross-fitting needs one model for each fold and arm, and again for each seed. Fitted
one by one they cost thousands of small jobs each. Here all models grow together: one
job per tree level sums, for every model, node, feature and bin, the rows and their
residuals, and the driver picks the splits from these sums. Where the rows of a model
fit into a task, these jobs would mostly wait and read rows again; then one job grows
all models in the same way, each in a task of its own.

Sums are those of whole numbers (residuals on a fine grid), and rows are drawn for a
tree by a hash of seed, tree and key. Models are therefore the same for any number
and order of partitions, and of two sibling nodes only the one with fewer rows is
summed: the other one's sums are what is left of their parent's. Rows are kept as
packed blocks, with the predictions of the models they train; a lost block is computed
again from the last checkpoint and the trees since then.
"""

from __future__ import annotations

import hashlib
import math
import pickle
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectpanel.sources.store import shared_root

#: Rows of one task, on average; an eighth of them as long as there are cores left.
TASK_ROWS = 400_000
#: Units of a seed, in such tasks, up to which each of its models grows in a task of its own. A row takes
#: about 150 bytes there. Larger models grow together in jobs that read all rows anew for every tree level.
MOST_TIMES = 10
#: Units that the bins of features are taken from, at most.
BIN_SAMPLE = 20_000
#: Bytes sent along with every task. Messages that don't fill a socket's buffer wait some
#: 40 ms for an acknowledgement, which thousands of short jobs would add up to minutes.
FILLER = bytes(100_000)
#: Steps between 0 and the largest outcome, where sums stay exact with as many.
RESOLUTION = 2.0**30
#: Trees whose predictions every job adds anew, before blocks are stored with them; and trees
#: after which blocks are checkpointed, which ends their lineage.
RECENT_TREES, FRESH_START = 1, 40
#: Combinations of bins that features are counted by together, at most.
COMBINATIONS = 1024
_KEPT = StorageLevel.MEMORY_AND_DISK


@dataclass(frozen=True)
class BoostingSpec:
    """The learner: squared loss, L2 penalty on leaves, shares of rows and features per tree."""

    trees: int = 400
    depth: int = 5
    rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    leaf_penalty: float = 1.0
    bins: int = 32

    @property
    def key(self) -> str:
        """A short name for these parameters, for what is stored under them."""
        return hashlib.sha1(repr(self).encode()).hexdigest()[:12]


@dataclass
class Trees:
    """The trees of all models. Arrays are indexed by model, then by node or leaf.

    Every tree is complete: a node without a useful split sends all rows left.
    """

    base: np.ndarray
    splits: list[list[tuple[np.ndarray, np.ndarray]]] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def predict(self, model: int, codes: np.ndarray) -> np.ndarray:
        """Predictions of one model for binned rows."""
        out = np.full(len(codes), self.base[model])
        for levels, leaves in zip(self.splits, self.leaves, strict=True):
            out += leaves[model, _place(levels, model, codes)]
        return out


def _place(levels: list[tuple[np.ndarray, np.ndarray]], model: int, codes: np.ndarray) -> np.ndarray:
    """The node that each row reaches below the given levels."""
    return _placed_on(np.zeros(len(codes), np.int64), levels, model, codes)


def _placed_on(
    node: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], model: int, codes: np.ndarray
) -> np.ndarray:
    """The node that each row of ``node`` reaches below further levels."""
    flat, first = codes.reshape(-1), np.arange(len(codes)) * codes.shape[1]
    for features, cuts in levels:
        node = 2 * node + (flat.take(first + features[model].take(node)) > cuts[model].take(node))
    return node


@dataclass
class Joint:
    """Some features of a block as one: each row's combination of their bins.

    Rows are counted by combination, and a feature's bins are summed from these
    counts, so that rows are passed once for all these features.
    """

    features: list[int]
    #: The bins of every combination that occurs, by feature.
    table: np.ndarray
    codes: np.ndarray

    @cached_property
    def spread(self) -> np.ndarray:
        """For every combination, 1 at the bin of each feature."""
        bins = np.arange(int(self.table.max(initial=0)) + 1)
        return (self.table[:, :, None] == bins).reshape(len(self.table), -1).astype(float)

    def by_bin(self, counts: np.ndarray) -> np.ndarray:
        """Counts by node and combination as counts by node, feature and bin."""
        return (counts @ self.spread).reshape(len(counts), len(self.features), -1)


def joint_features(codes: np.ndarray) -> list[Joint]:
    """All features, joined in their order as long as few combinations occur."""
    out: list[Joint] = []
    for feature, column in enumerate(codes.T):
        size = int(column.max(initial=0)) + 1
        if out:
            last = out[-1]
            both = last.codes.astype(np.int64) * size + column
            found = np.flatnonzero(np.bincount(both, minlength=1))
            if len(found) <= COMBINATIONS:
                place = np.zeros(len(last.table) * size + 1, np.uint16)
                place[found] = np.arange(len(found))
                table = np.column_stack([last.table[found // size], (found % size).astype(np.uint8)])
                out[-1] = Joint([*last.features, feature], table, place[both])
                continue
        out.append(Joint([feature], np.arange(size, dtype=np.uint8)[:, None], column.astype(np.uint16)))
    return out


@dataclass
class Block:
    """Rows of one seed and arm: binned features, outcomes and the predictions of its models."""

    group: int
    keys: np.ndarray
    folds: np.ndarray
    codes: np.ndarray
    labels: np.ndarray
    predictions: np.ndarray | None
    joint: list[Joint] | None = None


def cross_fit_trees(
    rows: DataFrame, folds: int, seeds: list[int], spec: BoostingSpec = BoostingSpec()
) -> DataFrame:
    """Predict every row's outcome under both arms by models that haven't seen its fold.

    ``rows`` has a unique ``key`` per ``seed``, ``t`` (arm, 0 or 1), ``fold`` (from 0),
    ``label`` and ``x`` (an array of doubles; null counts as 0). Rows with a null label
    are scored, but train nothing. Returns ``seed``, ``key``, ``pred_treated`` and
    ``pred_control``. Raises ValueError where an arm has no rows outside of some fold.
    """
    spark = rows.sparkSession
    x = F.transform("x", lambda v: F.coalesce(v, F.lit(0.0)))
    label = F.when(~F.isnan("label"), F.col("label"))
    rows = rows.select(F.col("key").cast("string"), "seed", "t", "fold", label.alias("label"), x.alias("x"))
    edges = feature_edges(rows, spec.bins)
    size = rows.agg(F.count("*").alias("n"), F.max(F.abs("label")).alias("top")).first()
    least, most = (math.ceil(size.n / rows_each) for rows_each in (TASK_ROWS, TASK_ROWS / 8))
    parts = max(1, least, min(most, spark.sparkContext.defaultParallelism))
    # Whole numbers up to 2**51 are exact in double precision, and residuals stay within four times the outcomes.
    top = max(size.top or 0.0, 1e-300)
    steps = 2.0 ** math.floor(math.log2(min(RESOLUTION, 2.0**51 / (4 * max(1, size.n))) / top))

    packed = rows.withColumn("hash", F.xxhash64("key")).repartition(parts, "key")
    binned = packed.filter("label IS NOT NULL").mapInArrow(_packed(edges, seeds), "block binary")
    shared_root(spark)
    first, growth = binned.rdd.map(lambda row: pickle.loads(row.block)), _Growth(spec, folds, seeds, len(edges), steps)
    # Every unit is there once for each seed, and a model learns from one seed's rows.
    if size.n <= MOST_TIMES * TASK_ROWS * len(seeds):
        trees = _grown_apart(first, growth)
    else:
        first.persist(_KEPT)
        trees = _grow(first, growth)
        first.unpersist()
    shared = spark.sparkContext.broadcast((edges, trees))
    schema = "seed int, key string, pred_treated double, pred_control double"
    return packed.mapInArrow(_scored(shared, seeds, folds), schema)


def feature_edges(rows: DataFrame, bins: int) -> list[np.ndarray]:
    """For each feature, the values that part its bins: quantiles of the units with the lowest hashes."""
    sample = rows.groupBy("key").agg(F.min("x").alias("x")).orderBy(F.xxhash64("key"), "key").limit(BIN_SAMPLE)
    values = np.array([r.x for r in sample.select("x").collect()], float)
    if not values.size:
        raise ValueError("there are no rows to fit")
    places = np.arange(1, bins) / bins
    return [np.unique(np.quantile(column, places, method="lower")) for column in values.T]


def _codes(x: pa.Array, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of every row and feature."""
    values = x.flatten().to_numpy().reshape(-1, len(edges))
    return np.stack([np.searchsorted(e, v) for e, v in zip(edges, values.T, strict=True)], 1).astype(np.uint8)


def _packed(edges: list[np.ndarray], seeds: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for batch in batches:
            keys, folds, labels = (batch.column(c).to_numpy() for c in ("hash", "fold", "label"))
            codes, groups = _codes(batch.column("x"), edges), _groups(batch, seeds)
            for group in np.unique(groups):
                own = groups == group
                columns = keys[own].view(np.uint64), folds[own].astype(np.int16), codes[own], labels[own]
                parts.setdefault(int(group), []).append(columns)
        # One block for each seed and arm: many small ones would cost more than their rows.
        for group, columns in parts.items():
            block = Block(group, *map(np.concatenate, zip(*columns, strict=True)), None)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], ["block"])

    return run


def _groups(batch: pa.RecordBatch, seeds: list[int]) -> np.ndarray:
    """Seed and arm of each row as one number; each has a model for every fold."""
    places = {seed: 2 * i for i, seed in enumerate(seeds)}
    return np.array([places[s] for s in batch.column("seed").to_pylist()], np.int64) + batch.column("t").to_numpy()


def _scored(shared, seeds: list[int], folds: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, trees = shared.value
        for batch in batches:
            codes, fold = _codes(batch.column("x"), edges), batch.column("fold").to_numpy()
            series = _groups(batch, seeds) // 2
            out = np.empty((2, len(codes)))
            for one, held in {*zip(series.tolist(), fold.tolist(), strict=True)}:
                own = (series == one) & (fold == held)
                for arm in (0, 1):
                    out[arm, own] = trees.predict((2 * one + arm) * folds + held, codes[own])
            columns = [batch.column("seed"), batch.column("key"), pa.array(out[1]), pa.array(out[0])]
            yield pa.RecordBatch.from_arrays(columns, ["seed", "key", "pred_treated", "pred_control"])

    return run


# -- growing ---------------------------------------------------------------------


@dataclass(frozen=True)
class _Growth:
    """What every job needs to know of the models."""

    spec: BoostingSpec
    folds: int
    seeds: list[int]
    n_features: int
    steps: float
    arms: int = 2

    @property
    def models(self) -> int:
        return self.arms * len(self.seeds) * self.folds


def _grow(first, growth: _Growth) -> Trees:
    """Grow all trees over ``first``, a distributed collection of blocks."""
    spec = growth.spec
    trees = _start(sum(first.map(lambda block: _label_sums(block, growth)).collect()), growth)
    blocks, earlier, recent = _advanced(first, trees, growth).persist(_KEPT), None, _no_trees(growth)
    for number in range(spec.trees):
        levels, leaves = _next_tree(
            lambda *nodes, known=(blocks, recent, number): _node_sums(*known, growth, *nodes), number, growth
        )
        for grown in (trees, recent):
            grown.splits.append(levels)
            grown.leaves.append(leaves)
        if earlier is not None:  # this tree's jobs have stored the blocks made from them
            earlier.unpersist()
            earlier = None
        if (number + 1) % RECENT_TREES == 0:
            earlier, blocks = blocks, _advanced(blocks, recent, growth).persist(_KEPT)
            if (number + 1) % FRESH_START == 0:
                blocks.checkpoint()
            recent = _no_trees(growth)
    for held in (earlier, blocks):
        if held is not None:
            held.unpersist()
    return trees


def _grown_apart(first, growth: _Growth) -> Trees:
    """The trees that :func:`_grow` gives, with a task for each model."""

    def rows_of_models(block: Block) -> Iterator[tuple[int, Block]]:
        for fold, model in enumerate(_models(block, growth)):
            own = block.folds != fold
            columns = (column[own] for column in (block.keys, block.folds, block.codes, block.labels))
            yield model, Block(0, *columns, None)

    def grown(rows: tuple[int, Iterable[Block]]) -> tuple[int, Trees]:
        model, blocks = rows
        columns = zip(*((b.keys, b.folds, b.codes, b.labels) for b in blocks), strict=True)
        keys, folds, codes, labels = map(np.concatenate, columns)
        # The fold that is held out is gone already.
        block = Block(0, keys, np.full_like(folds, -1), codes, labels, None)
        seed = growth.seeds[model // (growth.arms * growth.folds)]
        return model, _grow_one(block, replace(growth, folds=1, seeds=[seed], arms=1))

    models = first.flatMap(rows_of_models).groupByKey(growth.models).map(grown).collectAsMap()
    if len(models) < growth.models:
        raise ValueError("an arm has no rows outside of one fold")
    each = [models[model] for model in range(growth.models)]
    out = Trees(np.concatenate([t.base for t in each]))
    for number in range(growth.spec.trees):
        levels = zip(*(t.splits[number] for t in each), strict=True)
        out.splits.append([tuple(map(np.concatenate, zip(*level, strict=True))) for level in levels])
        out.leaves.append(np.concatenate([t.leaves[number] for t in each]))
    return out


def _grow_one(block: Block, growth: _Growth) -> Trees:
    """The trees of a single model, whose rows are one block."""
    trees = _start(_label_sums(block, growth), growth)
    block = _with_predictions(block, trees, growth)
    for number in range(growth.spec.trees):
        # The rows of a tree are drawn once and keep their nodes from level to level.
        drawn = list(_samples([block], _no_trees(growth), number, growth))
        levels, leaves = _next_tree(lambda *nodes, drawn=drawn: _sample_sums(drawn, growth, *nodes), number, growth)
        trees.splits.append(levels)
        trees.leaves.append(leaves)
        # Drawn rows are one level above their leaves; only the others start at the root.
        (sample,) = drawn
        others = np.ones(len(block.keys), bool)
        others[sample.rows] = False
        others = np.flatnonzero(others)
        block.predictions[sample.rows, 0] += leaves[0].take(sample.descend(levels))
        block.predictions[others, 0] += leaves[0].take(_place(levels, 0, block.codes.take(others, 0)))
    return trees


def _start(totals: np.ndarray, growth: _Growth) -> Trees:
    """Models without trees, which predict the mean outcome."""
    if not np.all(totals[:, 0]):
        raise ValueError("an arm has no rows outside of one fold")
    return Trees(totals[:, 1] / growth.steps / totals[:, 0])


def _next_tree(node_sums, number: int, growth: _Growth) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Splits and leaves of every model's next tree.

    ``node_sums`` takes the levels so far, the features wanted by each model and which
    node of each pair of siblings to sum (None at the root).
    """
    penalty = growth.spec.leaf_penalty
    wanted = np.repeat(_drawn_features(growth, number), growth.arms * growth.folds, axis=0)
    levels: list[tuple[np.ndarray, np.ndarray]] = []
    sums, smaller, sides = None, None, None
    for _ in range(growth.spec.depth):
        if sides is not None:
            rows = sides[..., 0].reshape(growth.models, -1, 2)
            smaller = (rows[..., 1] < rows[..., 0]).astype(np.int64)
        found = node_sums(levels, wanted, smaller)
        sums = found if sums is None else _with_siblings(found, sums, smaller)
        split, sides = best_splits(sums, wanted, penalty)
        levels.append(split)
    return levels, growth.spec.rate * sides[..., 1] / growth.steps / (sides[..., 0] + penalty)


def _with_siblings(found: np.ndarray, parents: np.ndarray, smaller: np.ndarray) -> np.ndarray:
    """The sums of all nodes, from those of one child of each parent."""
    first, rest = (smaller == 0)[..., None, None, None], parents - found
    both = np.stack([np.where(first, found, rest), np.where(first, rest, found)], 2)
    return both.reshape(len(found), -1, *found.shape[2:])


def _no_trees(growth: _Growth) -> Trees:
    return Trees(np.zeros(growth.models))


def _models(block: Block, growth: _Growth) -> range:
    """The models of a block's seed and arm, one for each fold."""
    return range(block.group * growth.folds, (block.group + 1) * growth.folds)


def _label_sums(block: Block, growth: _Growth) -> np.ndarray:
    """Rows and outcomes that each model learns from."""
    out = np.zeros((growth.models, 2))
    labels = np.rint(block.labels * growth.steps)
    for fold, model in enumerate(_models(block, growth)):
        out[model] = (block.folds != fold).sum(), labels[block.folds != fold].sum()
    return out


def _with_predictions(block: Block, trees: Trees, growth: _Growth) -> Block:
    """The block with the predictions of more trees added."""
    more = np.stack([trees.predict(model, block.codes) for model in _models(block, growth)], 1)
    joint = block.joint or joint_features(block.codes)
    return replace(block, joint=joint, predictions=more if block.predictions is None else block.predictions + more)


def _advanced(blocks, trees: Trees, growth: _Growth):
    return blocks.map(lambda block: _with_predictions(block, trees, growth))


@dataclass
class _Sample:
    """The rows of a block that one model's tree is grown on, with the nodes they have reached."""

    model: int
    rows: np.ndarray
    codes: np.ndarray
    joint: list[Joint]
    residuals: np.ndarray
    node: np.ndarray
    depth: int = 0

    def descend(self, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        self.node = _placed_on(self.node, levels[self.depth :], self.model, self.codes)
        self.depth = len(levels)
        return self.node


def _samples(blocks: Iterable[Block], recent: Trees, number: int, growth: _Growth) -> Iterator[_Sample]:
    """Each model's rows for one tree, with their residuals in steps."""
    for block in blocks:
        seed = growth.seeds[block.group // 2]
        drawn = _drawn(block.keys, seed, number, growth.spec.row_share)
        for fold, model in enumerate(_models(block, growth)):
            rows = np.flatnonzero(drawn & (block.folds != fold))
            codes, predicted = block.codes.take(rows, 0), block.predictions[rows, fold]
            if recent.splits:
                predicted = predicted + recent.predict(model, codes)
            residuals = np.rint((block.labels[rows] - predicted) * growth.steps)
            joint = [replace(j, codes=j.codes.take(rows)) for j in block.joint]
            for own, whole in zip(joint, block.joint, strict=True):
                own.spread = whole.spread
            yield _Sample(model, rows, codes, joint, residuals, np.zeros(len(rows), np.int64))


def _sample_sums(
    samples: Iterable[_Sample],
    growth: _Growth,
    levels: list[tuple[np.ndarray, np.ndarray]],
    wanted: np.ndarray,
    smaller: np.ndarray | None,
) -> np.ndarray:
    """Rows and residuals (in steps) of every model, node, wanted feature and bin.

    Below the root only the smaller child of each node is summed, in its parent's place.
    """
    nodes = 1 if smaller is None else smaller.shape[1]
    out = np.zeros((growth.models, nodes, growth.n_features, growth.spec.bins, 2))
    for sample in samples:
        model, node, residuals, rows = sample.model, sample.descend(levels), sample.residuals, None
        if smaller is not None:
            rows = np.flatnonzero(smaller[model].take(node >> 1) == node & 1)
            node, residuals = node.take(rows) >> 1, residuals.take(rows)
        for joint in sample.joint:
            own = [(i, feature) for i, feature in enumerate(joint.features) if wanted[model, feature]]
            if not own:
                continue
            cells = node * len(joint.table) + (joint.codes if rows is None else joint.codes.take(rows))
            for what, weights in enumerate((None, residuals)):
                counts = np.bincount(cells, weights, nodes * len(joint.table)).reshape(nodes, -1)
                sums = joint.by_bin(counts)
                for i, feature in own:
                    out[model, :, feature, : sums.shape[2], what] += sums[:, i]
    return out


def _node_sums(blocks, recent: Trees, number: int, growth: _Growth, *nodes) -> np.ndarray:
    """:func:`_sample_sums` of distributed blocks, from one job."""

    def of_task(part: Iterator[Block], _filler: bytes = FILLER) -> Iterator[bytes]:
        flat = _sample_sums(_samples(part, recent, number, growth), growth, *nodes).reshape(-1, 2)
        used = np.flatnonzero(flat[:, 0])
        yield _shrunk(used, flat[used])

    used, sums = _restored(blocks.mapPartitions(of_task).treeReduce(_merged))
    smaller = nodes[-1]
    shape = growth.models, 1 if smaller is None else smaller.shape[1], growth.n_features, growth.spec.bins
    out = np.zeros((math.prod(shape), 2))
    out[used] = sums
    return out.reshape(*shape, 2)


def _shrunk(used: np.ndarray, sums: np.ndarray) -> bytes:
    """The cells that hold rows, and their whole sums, compressed."""
    return zlib.compress(pickle.dumps((np.diff(used, prepend=0), sums.T.astype(np.int64))), 1)


def _restored(cells: bytes) -> tuple[np.ndarray, np.ndarray]:
    gaps, sums = pickle.loads(zlib.decompress(cells))
    return gaps.cumsum(), sums.T.astype(float)


def _merged(a: bytes, b: bytes) -> bytes:
    """Two sets of cells as one, with their sums added."""
    parts = _restored(a), _restored(b)
    used, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    sums = np.zeros((len(used), 2))
    np.add.at(sums, place, np.concatenate([p[1] for p in parts]))
    return _shrunk(used, sums)


def best_splits(
    sums: np.ndarray, wanted: np.ndarray, penalty: float
) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """The split of every model and node that lowers the penalised squared loss most.

    ``sums`` need to hold the ``wanted`` features only. Returns features and cuts (rows
    in bins beyond the cut go right) and what lies on both sides: rows and residuals of
    every child. Ties go to the first feature and bin.
    """
    models, nodes, _, bins, _ = sums.shape
    left = sums.cumsum(axis=3)
    # Every feature's bins hold all rows of a node.
    total = left[np.arange(models), :, wanted.argmax(axis=1), -1][:, :, None, None]
    right = total - left

    def worth(side: np.ndarray) -> np.ndarray:
        return side[..., 1] ** 2 / np.maximum(side[..., 0] + penalty, 1e-300)

    after = worth(left) + worth(right)
    useful = (left[..., 0] > 0) & (right[..., 0] > 0) & wanted[:, None, :, None]
    useful &= after - worth(total) > 1e-9 * after
    gain = np.where(useful, after, -1).reshape(models, nodes, -1)
    best = gain.argmax(axis=2)
    split = np.take_along_axis(gain, best[..., None], 2)[..., 0] >= 0
    features, cuts = np.where(split, best // bins, 0), np.where(split, best % bins, bins)
    m, n = np.ogrid[:models, :nodes]
    chosen = np.where(split[..., None], left[m, n, features, np.minimum(cuts, bins - 1)], total[:, :, 0, 0])
    sides = np.stack([chosen, total[:, :, 0, 0] - chosen], 2).reshape(models, 2 * nodes, 2)
    return (features, cuts), sides


def _drawn(keys: np.ndarray, seed: int, tree: int, share: float) -> np.ndarray:
    """Which rows a tree sees: those whose hash with seed and tree is low enough."""
    start = np.random.SeedSequence([seed, tree]).generate_state(1, np.uint64)[0]
    mixed = (keys ^ start) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed / 2.0**64 < share


def _drawn_features(growth: _Growth, tree: int) -> np.ndarray:
    """For each seed, which features a tree may split on."""
    n = growth.n_features
    out = np.zeros((len(growth.seeds), n), bool)
    for own, seed in zip(out, growth.seeds, strict=True):
        own[np.random.default_rng([seed, tree]).permutation(n)[: max(1, int(growth.spec.feature_share * n))]] = True
    return out
