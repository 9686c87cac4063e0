"""Gradient-boosted trees for any number of classes and settings, grown together in shared passes over the rows.

Each class is told from the rest by its own trees.  The first tree fits +1 and -1, each later one the
gradient of the logistic loss, at a tenth of its weight; a split is chosen by the variance that it takes away.

Features are cut at no more than 127 places, and the rows are stored as blocks of place numbers, one byte
each.  Per level of a tree, tasks add up the residuals by place, Spark adds up the tasks' sums, and only
these few numbers reach the driver, which chooses the splits.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsense.operators.changes import ROWS_PER_TASK

# Numbers of places per feature, one more than places where it may be cut.
PLACES = 128
# Evenly spaced values that stand for a batch of rows, or for a task's batches, when cuts are chosen.
POINTS = 512
LEARNING_RATE = 0.1


def _numbers(batch: pa.RecordBatch, arrays: dict[str, int]) -> np.ndarray:
    """The rows' numbers from the array columns (name: length), side by side."""
    return np.hstack([batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                      for name, size in arrays.items() if size])


def even_points(values: np.ndarray, weights: np.ndarray | None, count: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``count`` of the values that part their weight evenly, the smallest among them, with new weights.

    Without ``weights`` each value weighs one."""
    if weights is None:
        if len(values) <= count:
            return values, np.ones(len(values))
        return np.sort(values)[np.arange(count) * len(values) // count], np.full(count, len(values) / count)
    if len(values) <= count:
        return values, weights
    order = np.argsort(values)
    upto, total = weights[order].cumsum(), weights.sum()
    at = np.searchsorted(upto, np.arange(count) * (total / count), side="right")
    return values[order][np.minimum(at, len(values) - 1)], np.full(count, total / count)


def cut_points(rows: DataFrame, arrays: dict[str, int]) -> list[list[float]]:
    """For each number in the array columns (name: length), the values where trees may split it.

    They part the rows evenly; the smallest value is always one of them, so a rare 1 among zeros is found.
    All rows count: a batch is summed up by some of its values, and a task by some of its batches'."""

    def summaries(batches):
        kept: list = [[] for _ in range(sum(arrays.values()))]
        for batch in batches:
            if batch.num_rows:
                numbers = _numbers(batch, arrays)
                for column, found in zip(numbers.T, kept):
                    found.append(even_points(column, None, POINTS))
        for i, found in enumerate(kept):
            if found:
                values, weights = even_points(*map(np.concatenate, zip(*found)), 4 * POINTS)
                yield pa.RecordBatch.from_pydict({"number": pa.array([i] * len(values), pa.int32()),
                                                  "value": pa.array(values, pa.float64()),
                                                  "weight": pa.array(weights, pa.float64())})

    def cuts(found: pd.DataFrame) -> pd.DataFrame:
        values, _ = even_points(found["value"].to_numpy(), found["weight"].to_numpy(), PLACES - 1)
        return pd.DataFrame({"number": found["number"].iloc[0], "value": np.unique(values)})

    chosen: list = [[] for _ in range(sum(arrays.values()))]
    points = rows.select(*[name for name, size in arrays.items() if size]).mapInArrow(
        summaries, "number INT, value DOUBLE, weight DOUBLE")
    for r in points.groupBy("number").applyInPandas(cuts, "number INT, value DOUBLE").collect():
        chosen[r["number"]].append(r["value"])
    return [sorted(values) for values in chosen]


def place_blocks(rows: DataFrame, arrays: dict[str, int], cuts: list[list[float]], n_rows: int) -> DataFrame:
    """Blocks (places, labels) of the ``n_rows`` rows: for each number in the array columns its place among the cuts.

    They are spread over as many equal tasks as the rows need, however few files these came from."""

    def encode(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = _numbers(batch, arrays)
            places = np.array([np.searchsorted(c, numbers[:, i]) for i, c in enumerate(cuts)], dtype=np.uint8)
            labels = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"places": pa.array([places.tobytes()], pa.binary()),
                                              "labels": pa.array([labels.tobytes()], pa.binary())})

    return rows.select(*[name for name, size in arrays.items() if size], "label").mapInArrow(
        encode, "places BINARY, labels BINARY").repartition(-(-n_rows // ROWS_PER_TASK))


def _leaves(tree: dict) -> list[dict]:
    """The leaves from left to right."""
    return [tree] if tree["leaf"] else _leaves(tree["left"]) + _leaves(tree["right"])


def _leaf_numbers(tree: dict, places: list[np.ndarray], first: int = 0):
    """Each row's leaf, numbered from left to right."""
    if tree["leaf"]:
        return np.uint8(first)
    left = _leaf_numbers(tree["left"], places, first)
    right = _leaf_numbers(tree["right"], places, first + len(_leaves(tree["left"])))
    # One of two numbers by a mask of bits, which is many times faster on bytes than np.where.
    goes_left = np.negative((places[tree["feature"]] <= tree["place"]).view(np.uint8))
    return right ^ ((left ^ right) & goes_left)


def _residuals(is_class: np.ndarray, trees: list[dict], places: list[np.ndarray]) -> np.ndarray:
    """What the trees so far leave to explain, per row."""
    if not trees:
        return np.where(is_class, 1.0, -1.0)
    # exp(2 * margin), as a product of factors that are looked up: by place for trees of one split, which add
    # up first, so rows cost no more with more such trees, and by leaf for others.
    by_place: dict = {}
    odds = np.ones(len(is_class))
    for n, tree in enumerate(trees):
        values = np.array([leaf["value"] for leaf in _leaves(tree)]) * (LEARNING_RATE if n else 1.0)
        if len(values) == 2:
            sums = by_place.setdefault(tree["feature"], np.zeros(PLACES))
            sums[:tree["place"] + 1] += values[0]
            sums[tree["place"] + 1:] += values[1]
        else:
            odds *= np.exp(2.0 * values).take(_leaf_numbers(tree, places), mode="clip")
    for feature, sums in by_place.items():
        odds *= np.exp(2.0 * sums).take(places[feature], mode="clip")
    # The gradient 4t / (1 + exp(2t * margin)) for t = 1, which is 4 less for t = -1.
    odds += 1.0
    np.divide(4.0, odds, out=odds)
    odds -= 4.0 * ~is_class
    return odds


def _place_sums(blocks: DataFrame, wanted: list[tuple[int, list[dict], list[dict]]], shared: int,
                own: bool) -> list[np.ndarray]:
    """For each (class, trees so far, trees in growth) and each of the latter: the number of rows and the sum of
    residuals by leaf, feature and place.

    The first ``shared`` features serve all classes; with ``own`` each class has one more of its own."""
    sizes = [(2, len(_leaves(tree)), shared + own, PLACES) for _, _, growing in wanted for tree in growing]

    def partial_sums(batches):
        totals = [np.zeros(size) for size in sizes]
        for batch in batches:
            for block, labels in zip(batch.column("places"), batch.column("labels")):
                label = np.frombuffer(labels.as_buffer(), dtype=np.int32)
                stored = np.frombuffer(block.as_buffer(), dtype=np.uint8).reshape(-1, len(label))
                wide = stored.astype(np.intp)
                counts = [np.bincount(p, minlength=PLACES) for p in wide]
                # Where a feature has two places, as a category does, a product is faster than sums by place.
                pairs = [np.flatnonzero(c) for c in counts]
                second = {f: (p == pair[1]).astype(float) for f, (p, pair) in enumerate(zip(stored, pairs)) if len(pair) == 2}
                number = 0
                for k, trees, growing in wanted:
                    features = [*range(shared)] + ([shared + k] if own else [])
                    places = [stored[f] for f in features]
                    residuals = _residuals(label == k, trees, places)
                    for tree in growing:
                        total, number = totals[number], number + 1
                        leaves = total.shape[1]
                        leaf = _leaf_numbers(tree, places).astype(np.intp) * PLACES
                        for i, f in enumerate(features):
                            if leaves == 1 and f in second:
                                total[0, 0, i] += counts[f]
                                part = residuals @ second[f]
                                total[1, 0, i, pairs[f]] += (residuals.sum() - part, part)
                                continue
                            at = wide[f] + leaf if leaves > 1 else wide[f]
                            rows = np.bincount(at, minlength=leaves * PLACES) if leaves > 1 else counts[f]
                            total[0, :, i] += rows.reshape(leaves, PLACES)
                            total[1, :, i] += np.bincount(at, residuals, leaves * PLACES).reshape(leaves, PLACES)
        yield pa.RecordBatch.from_pydict({"tree": pa.array(range(len(totals)), pa.int32()),
                                          "sums": pa.array([t.tobytes() for t in totals], pa.binary())})

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(s) for s in parts["sums"])
        return pd.DataFrame({"tree": parts["tree"].iloc[:1], "sums": [total.tobytes()]})

    schema = "tree INT, sums BINARY"
    sums = blocks.mapInArrow(partial_sums, schema).groupBy("tree").applyInPandas(add_up, schema).collect()
    found = {r["tree"]: np.frombuffer(r["sums"]) for r in sums}
    return [found[i].reshape(size) for i, size in enumerate(sizes)]


def _split(counts: np.ndarray, sums: np.ndarray, cuts: list[list[float]], min_gain: float) -> dict:
    """The best split of a leaf, given its rows and residuals by (feature, place), or the leaf if none gains enough."""
    n, total = counts[0].sum(), sums[0].sum()
    leaf = {"leaf": True, "value": float(total / n) if n else 0.0}
    left_n, left = counts.cumsum(axis=1)[:, :-1], sums.cumsum(axis=1)[:, :-1]
    right_n, right = n - left_n, total - left
    parted = (left_n > 0) & (right_n > 0)
    if not parted.any():
        return leaf
    gain = np.where(parted, left ** 2 / np.maximum(left_n, 1) + right ** 2 / np.maximum(right_n, 1) - total ** 2 / n, 0.0) / n
    f, place = np.unravel_index(gain.argmax(), gain.shape)
    if gain[f, place] < max(min_gain, 1e-12):
        return leaf
    return {"leaf": False, "feature": int(f), "place": int(place), "threshold": float(cuts[f][place]),
            "left": {"leaf": True, "value": float(left[f, place] / left_n[f, place])},
            "right": {"leaf": True, "value": float(right[f, place] / right_n[f, place])}}


def _grown(tree: dict, splits: list[dict]) -> dict:
    """``tree`` with its leaves replaced by ``splits``, from left to right; uses them up."""
    if tree["leaf"]:
        return splits.pop(0)
    return tree | {"left": _grown(tree["left"], splits), "right": _grown(tree["right"], splits)}


def boost(blocks: DataFrame, classes: int, shared_cuts: list[list[float]], own_cuts: list[list[float]],
          settings: list[tuple[int, int, float]]) -> list[list[list[tuple[float, dict]]]]:
    """For each setting (trees, depth, least gain) and class, its trees with their weights.

    ``blocks`` should be persisted: every level of the trees reads them once, for all settings and classes.
    Settings whose trees are still the same share their sums."""
    fits = [(s, k) for s in range(len(settings)) for k in range(classes)]
    done: dict = {fit: [] for fit in fits}
    for n in range(max(trees for trees, _, _ in settings)):
        growing = {(s, k): {"leaf": True, "value": 0.0} for s, k in fits if n < settings[s][0]}
        for level in range(max(settings[s][1] for s, _ in growing)):
            # A tree grows on while its last level brought splits.
            open_fits = [(s, k) for s, k in growing if level < settings[s][1] and (level == 0 or _depth(growing[s, k]) == level)]
            if not open_fits:
                break
            wanted: dict = {}
            keys = {fit: (json.dumps([fit[1], done[fit]]), json.dumps(growing[fit])) for fit in open_fits}
            for fit, (history, tree) in keys.items():
                wanted.setdefault(history, (fit[1], done[fit], {}))[2][tree] = growing[fit]
            sums = _place_sums(blocks, [(k, trees, list(same.values())) for k, trees, same in wanted.values()],
                               len(shared_cuts), bool(own_cuts))
            found = dict(zip([(history, tree) for history, (_, _, same) in wanted.items() for tree in same], sums))
            for s, k in open_fits:
                cuts = shared_cuts + own_cuts[k:k + 1]
                growing[s, k] = _grown(growing[s, k], [_split(*leaf, cuts, settings[s][2])
                                                       for leaf in zip(*found[keys[s, k]])])
        for fit, tree in growing.items():
            done[fit] = done[fit] + [tree]
    return [[[(LEARNING_RATE if n else 1.0, tree) for n, tree in enumerate(done[s, k])] for k in range(classes)]
            for s in range(len(settings))]


def _depth(tree: dict) -> int:
    return 0 if tree["leaf"] else 1 + max(_depth(tree["left"]), _depth(tree["right"]))
