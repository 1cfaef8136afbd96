"""How alike atom scenarios are, their nearest ones in other files, and vectors for searching them.

A frame is six numbers: a tenth of the velocity, and how many vehicles are on each side. Two atom
scenarios are aligned frame by frame, so that a slow and a fast course of the same events stay
close (dynamic time warping). Their distance is the cost of the best alignment by length.

Aligning all pairs would not scale. For the nearest ones, atom scenarios are laid along
space-filling curves by their average frame and length, each curve with an offset of its own. A
task holds one stretch of a curve, however alike its atom scenarios are, picks candidates there by
a few frames, and aligns these in full, except those that are surely farther than ten others.

A vector follows from an atom scenario's distances to LANDMARKS learned ones, so it needs no others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.operators.atoms import SIDES
from scenelake.session import ship_package

LANDMARKS = 128
DIMENSIONS = 64
JUDGED = 300  # atom scenarios whose pairs tell how good vectors are
NEIGHBOURS = 10
CURVES = 6
BITS = 8  # of a coordinate on a curve
STRETCH = 2000  # atom scenarios in a task
ALIGNED = 100  # candidates of an atom scenario on a curve
FIRST = 2 * NEIGHBOURS  # of these, whose distances show which others are too far away
FEW = 8  # frames that candidates are picked by
WIDTH = len(SIDES) + 1
ROUNDING = 1e-9  # far above that of a distance
SIDE_BY_SIDE = 16384  # frames on each side of the pairs that are aligned at once

KEY = ("source_path", "ego_id", "start_step")
ATOM = "source_path string, scenario_id string, ego_id bigint, start_step bigint, frames array<double>"
PAIR = (
    "source_path string, ego_id bigint, start_step bigint, neighbour_source_path string, neighbour_ego_id bigint, "
    "neighbour_start_step bigint, distance double"
)

def sequences(atoms: DataFrame) -> DataFrame:
    """One row per atom scenario, with its frames one after another in ``frames``."""
    numbers = [F.coalesce("velocity", F.lit(0.0)) / 10, *(F.size(side).cast("double") for side in SIDES)]
    frame = F.struct("time_step", F.array(*numbers).alias("numbers"))
    return atoms.groupBy(*KEY).agg(F.first("scenario_id").alias("scenario_id"), F.array_sort(F.collect_list(frame)).alias("f")).select(
        "source_path", "scenario_id", "ego_id", "start_step", F.flatten("f.numbers").alias("frames")
    )


def pair_distances(frames: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The distance of each pair of atom scenarios; ``one`` and ``other`` are places in ``frames``.

    Pairs of about the same length are aligned side by side. The costs of aligning the first i
    frames of one with the first j of the other are found for equal i + j at once."""
    lengths = np.array([len(f) for f in frames], int)
    starts = np.cumsum(lengths) - lengths
    numbers = np.concatenate([np.zeros((0, WIDTH)), *frames]).T
    one, other = np.where(lengths[one] <= lengths[other], (one, other), (other, one))
    out = np.zeros(len(one))
    order = np.lexsort((lengths[one], lengths[other]))
    while len(order):
        # the longest pairs that are left
        at = order[-max(1, SIDE_BY_SIDE // lengths[other[order[-1]]]) :]
        order = order[: -len(at)]
        n, m = lengths[one[at]], lengths[other[at]]
        out[at] = _aligned(numbers, starts[one[at]], n, starts[other[at]], m) / (n + m)
    return out


def _aligned(numbers: np.ndarray, one: np.ndarray, n: np.ndarray, other: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The cost of the best alignment of each pair, given where its frames start and how many they are.
    Beyond the end of a shorter one lie frames of others, which no cost up to its end depends on."""
    high, wide = n.max(), m.max()
    front = numbers.take(one + np.arange(high)[:, None], axis=1, mode="clip")
    back = numbers.take(other + np.arange(wide)[::-1, None], axis=1, mode="clip")  # last frame first
    before = last = np.full((high + 1, len(n)), np.inf)
    out = np.zeros(len(n))
    for both in range(high + wide - 1):
        a, z = max(0, both - wide + 1), min(high, both + 1)
        shift = wide - 1 - both
        apart = front[:, a:z] - back[:, shift + a : shift + z]
        cost = np.abs(apart, out=apart).sum(axis=0)
        if both:
            cost += np.minimum(np.minimum(last[a + 1 : z + 1], last[a:z]), before[a:z])
        before, last = last, np.full_like(last, np.inf)
        last[a + 1 : z + 1] = cost
        ended = np.flatnonzero(n + m - 2 == both)
        out[ended] = last[n[ended], ended]
    return out


def distances(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The distance of one atom scenario to each of the others; all are frames by WIDTH numbers."""
    return pair_distances([one, *others], np.zeros(len(others), int), np.arange(1, len(others) + 1))


def _frames(column: pa.Array) -> list[np.ndarray]:
    return [np.array(f).reshape(-1, WIDTH) for f in column.to_pylist()]


# -- the nearest ones of other files ---------------------------------------------------------


def places(frames: list[np.ndarray]) -> np.ndarray:
    """The place of each atom scenario on each curve: the bits of its coordinates in turn."""
    size = np.array([[*f.mean(axis=0), len(f) / 16] for f in frames]).reshape(-1, WIDTH + 1)
    out = np.zeros((len(frames), CURVES), np.int64)
    for curve in range(CURVES):
        offset = np.random.default_rng(curve).random(WIDTH + 1)
        grid = ((np.abs(size) / (1 + np.abs(size)) + offset) / 2 * 2**BITS).astype(np.int64)
        for bit in range(BITS - 1, -1, -1):
            for axis in range(WIDTH + 1):
                out[:, curve] = out[:, curve] * 2 + (grid[:, axis] >> bit & 1)
    return out


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = places(_frames(batch.column("frames")))
        yield batch.append_column("places", pa.array(list(found), pa.list_(pa.int64())))


def _all_distances(frames: list[np.ndarray], picked: list[np.ndarray]) -> list[np.ndarray]:
    """The distances of the first atom scenarios to those picked for each. Two that picked each
    other are aligned once."""
    counts = [len(p) for p in picked]
    one, other = np.repeat(np.arange(len(picked)), counts), np.concatenate(picked)
    pairs, pair = np.unique(np.minimum(one, other) * len(frames) + np.maximum(one, other), return_inverse=True)
    return np.split(pair_distances(frames, *np.divmod(pairs, len(frames)))[pair], np.cumsum(counts)[:-1])


def _nearest(landmarks: list[tuple], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest atom scenarios of other files within a stretch. Where one file fills a stretch,
    landmarks stand in."""
    got = [b for b in batches if b.num_rows]
    if not got:
        return
    rows = pa.Table.from_batches(got)
    keys = list(zip(*(rows.column(k).to_pylist() for k in KEY), strict=True)) + [key for key, _ in landmarks]
    frames = _frames(rows.column("frames")) + [f for _, f in landmarks]
    curve = np.append(rows.column("curve").to_numpy(), np.full(len(landmarks), -1))
    file = np.unique([k[0] for k in keys], return_inverse=True)[1]
    few = np.array([f[np.linspace(0, len(f) - 1, FEW).round().astype(int)].ravel() for f in frames])
    length = np.array([len(f) for f in frames])
    picked = []
    for i in range(rows.num_rows):
        others = np.flatnonzero((curve == curve[i]) & (file != file[i]))
        if len(others) < NEIGHBOURS:
            here = {keys[k] for k in others}
            others = np.append(others, [k for k in np.flatnonzero((curve == -1) & (file != file[i])) if keys[k] not in here]).astype(int)
        rough = np.abs(few[others] - few[i]).sum(axis=1) * np.maximum(length[others], length[i]) / (length[others] + length[i])
        picked.append(others[np.argsort(rough, kind="stable")[:ALIGNED]])
    exact = _all_distances(frames, [p[:FIRST] for p in picked])
    low, high = (np.array([edge(f, axis=0) for f in frames]) for edge in (np.min, np.max))
    rest = []
    for f, others, apart in zip(frames, picked, exact):
        # Each frame is aligned with one of the other's, so it costs at least its way to their range.
        others = others[FIRST:]
        way = np.maximum(np.maximum(low[others] - f[:, None], f[:, None] - high[others]), 0).sum(axis=(0, 2)) / (len(f) + length[others])
        rest.append(others[way <= np.sort(apart)[NEIGHBOURS - 1] + ROUNDING] if len(others) else others)
    found = []
    for key, *parts in zip(keys, [p[:FIRST] for p in picked], rest, exact, _all_distances(frames, rest)):
        others, apart = np.concatenate(parts[:2]), np.concatenate(parts[2:])
        found += [(*key, *keys[others[k]], apart[k]) for k in np.argsort(apart, kind="stable")[:NEIGHBOURS]]
    if found:
        kinds = [pa.string(), pa.int64(), pa.int64()] * 2 + [pa.float64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)], [c.split()[0] for c in PAIR.split(", ")]
        )


def similar_atom_scenarios(found: DataFrame) -> DataFrame:
    """For each atom scenario the NEIGHBOURS nearest ones of other files, ranked by distance.

    ``found`` is a stored table of :func:`sequences`. Distances are exact; now and then a
    neighbour is missed for one slightly farther away."""
    ship_package(found.sparkSession)
    stretches = -(-found.count() // STRETCH)
    curves = CURVES if stretches > 1 else 1
    on_curves = found.mapInArrow(_placed, ATOM + ", places array<bigint>").select(
        *KEY, "frames", F.posexplode(F.slice("places", 1, curves)).alias("curve", "place")
    )
    near = on_curves.repartitionByRange(max(1, stretches * curves), "curve", "place", F.xxhash64(*KEY)).mapInArrow(
        partial(_nearest, landmarks_of(found)), PAIR
    )
    order = Window.partitionBy(*KEY).orderBy("distance", *(f"neighbour_{k}" for k in KEY))
    return (
        near.dropDuplicates([*KEY, *(f"neighbour_{k}" for k in KEY)])
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS)
        .select(*KEY, *(f"neighbour_{k}" for k in KEY), "rank", "distance")
    )


# -- vectors ---------------------------------------------------------------------------------


def choose_landmarks(found: DataFrame) -> DataFrame:
    """LANDMARKS atom scenarios from at most four fifths of the files, in turn from each. The
    choice depends on the rows alone, not on their order."""
    files = found.select("source_path").distinct()
    count = files.count()
    chosen = files.orderBy(F.xxhash64("source_path"), "source_path").limit(min(LANDMARKS, count - count // 5))
    turn = F.row_number().over(Window.partitionBy("source_path").orderBy(F.xxhash64("frames"), "ego_id", "start_step"))
    return (
        found.join(F.broadcast(chosen), "source_path")  # LANDMARKS rows at most
        .withColumn("turn", turn).orderBy("turn", F.xxhash64("source_path"), "source_path").limit(LANDMARKS).drop("turn")
    )


def landmarks_of(found: DataFrame) -> list[tuple]:
    """Key and frames of each landmark; LANDMARKS rows at most reach Spark's driver."""
    return rows_of(choose_landmarks(found))


def rows_of(few: DataFrame) -> list[tuple]:
    return [(tuple(r[k] for k in KEY), np.array(r.frames).reshape(-1, WIDTH)) for r in few.collect()]


class Space:
    """A space in which landmarks lie as far apart as the root of their distances, as far as that
    is possible (multidimensional scaling). Others are placed by their distances to landmarks."""

    def __init__(self, landmarks: list[np.ndarray]):
        self.landmarks = landmarks
        own = np.array([distances(f, landmarks) for f in landmarks]).reshape(len(landmarks), len(landmarks))
        self.middle = own.sum(axis=0) / max(1, len(own))
        sizes, axes = np.linalg.eigh((self.middle + self.middle[:, None] - own - self.middle.sum() / max(1, len(own))) / 2)
        large = [k for k in np.argsort(-sizes)[:DIMENSIONS] if sizes[k] > max(sizes.max(initial=0) / 100, 1e-9)]
        self.axes = np.zeros((len(landmarks), DIMENSIONS))  # fewer directions leave zeros at the end
        self.axes[:, : len(large)] = axes[:, large] / np.sqrt(sizes[large]) / 2

    def vector(self, frames: np.ndarray) -> np.ndarray:
        return ((self.middle - distances(frames, self.landmarks)) @ self.axes).astype(np.float32)


def _embedded(space: Space, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [space.vector(f) for f in _frames(batch.column("frames"))]
        yield batch.drop_columns(["frames"]).append_column("embedding", pa.array(vectors, pa.list_(pa.float32())))


def scenario_embeddings(found: DataFrame, landmarks: DataFrame) -> DataFrame:
    """A vector for each atom scenario, and whether landmarks come from its file."""
    ship_package(found.sparkSession)
    learned = rows_of(landmarks)
    files = sorted({key[0] for key, _ in learned})
    vectors = found.mapInArrow(partial(_embedded, Space([f for _, f in learned])), ATOM.replace("frames array<double>", "embedding array<float>"))
    return vectors.withColumn("trained", F.col("source_path").isin(files))


def quality(found: DataFrame, landmarks: DataFrame) -> float | None:
    """The rank correlation between distances of vectors and of atom scenarios, over pairs from
    different files that the landmarks don't come from. It is measured on JUDGED atom scenarios;
    None where there are too few."""
    learned = rows_of(landmarks)
    rest = found.where(~F.col("source_path").isin(sorted({key[0] for key, _ in learned})))
    rows = rows_of(rest.orderBy(F.xxhash64(*KEY)).limit(JUDGED))
    frames = [f for _, f in rows]
    space = Space([f for _, f in learned])
    vectors = [space.vector(f) for f in frames]
    pairs = [
        (np.linalg.norm(vectors[i] - vectors[k]), d)
        for i in range(len(rows)) for k, d in enumerate(distances(frames[i], frames[:i])) if rows[i][0][0] != rows[k][0][0]
    ]
    ranks = pd.DataFrame(pairs, columns=["vectors", "frames"]).rank()
    return float(np.corrcoef(ranks.vectors, ranks.frames)[0, 1]) if len(pairs) > 2 else None
