"""Atom scenarios on a hand-made road, and their distances against plain versions."""

from __future__ import annotations

import functools
import random

import numpy as np
import pyarrow as pa
import pytest
from tests.docs import obstacle, state
from tests.test_road_space import box, views

from pyspark.sql import functions as F

from scenelake.operators import atoms, likeness


def track(i, *points):
    """A vehicle at (step, x, y) each; a fourth value is its velocity."""
    first, *rest = (state(*p) for p in points)
    return obstacle(i, initial=first.replace("state>", "initialState>"), states=rest)


def test_sides_and_runs(spark):
    lanes = (
        box(1, 0, 0, succ=(2, 99), beside='<adjacentLeft ref="3" drivingDir="opposite"/>') + box(2, 10.5, 0)
        + box(3, 0, 4.5, beside='<adjacentRight ref="1" drivingDir="opposite"/>')
    )
    body = lanes + (
        track(10, (0, 5, 2), (1, 5, 2), (2, 500, 2), (3, 5, 2, None), (3, 15, 2))  # the second point of step 3 doesn't count
        + track(11, (0, 6, 2), (1, 15, 2), (2, 15, 2), (3, 15, 2))
        + track(12, (1, 5, 6), (2, None), (3, 500, 500))
        + obstacle(13, role="static", initial=state(0, 5, 2, tag="initialState"))
    )
    docs = views(spark, body, lanes, track(5, (0, 1, 1)))
    got = sorted(tuple(r)[2:] for r in atoms.atom_scenarios(docs).collect())
    assert got == [
        (10, 0, 1, 0, 8.5, [1], [11], [], [], [], []),
        (10, 0, 1, 1, 8.5, [1], [], [11], [], [12], []),
        (10, 3, 3, 3, None, [1], [], [11], [], [], []),
        (11, 0, 1, 0, 8.5, [1], [10], [], [], [], []),
        (11, 0, 1, 1, 8.5, [2], [], [], [10], [], []),
        (11, 3, 3, 3, 8.5, [2], [], [], [10], [], []),
        (12, 1, 1, 1, 8.5, [3], [], [], [], [], [10]),
    ]


def plainly(one, other):
    @functools.cache
    def cost(i, k):
        here = sum(abs(a - b) for a, b in zip(one[i], other[k], strict=True))
        before = [cost(a, b) for a, b in ((i - 1, k), (i, k - 1), (i - 1, k - 1)) if a >= 0 and b >= 0]
        return here + min(before, default=0)

    return cost(len(one) - 1, len(other) - 1) / (len(one) + len(other))


def courses(chance, count):
    return [
        np.array([[chance.random() * 3, *(chance.choice((0, 0, 1, 2)) for _ in range(5))] for _ in range(chance.randint(1, 12))])
        for _ in range(count)
    ]


def test_distances_match_plain_alignment():
    found = courses(random.Random(3), 25)
    table = np.array([likeness.distances(f, found) for f in found])
    assert np.allclose(table, [[plainly(a.tolist(), b.tolist()) for b in found] for a in found])
    assert (table == table.T).all()


def test_search_aligns_no_pair_needlessly(monkeypatch):
    """All others are candidates here, so the neighbours are exact, though not all pairs are aligned."""
    found = [np.repeat(c[:1], 1 + i % 5, axis=0) for i, c in enumerate(courses(random.Random(7), 90))]
    aligned, align = [], likeness.pair_distances
    monkeypatch.setattr(likeness, "pair_distances", lambda frames, one, other: aligned.extend(one) or align(frames, one, other))
    columns = [[f"file {i}" for i in range(90)], list(range(90)), [0] * 90, [f.ravel().tolist() for f in found], [0] * 90]
    stretch = pa.RecordBatch.from_pydict(dict(zip([*likeness.KEY, "frames", "curve"], columns, strict=True)))
    (near,) = likeness._nearest([], iter([stretch]))
    assert len(aligned) < 90 * 89 / 2
    got = np.array(near.column("distance")).reshape(90, 10)
    exact = [np.sort(np.delete(likeness.distances(f, found), i))[:10] for i, f in enumerate(found)]
    assert np.allclose(got, exact)


def stored(spark, scratch, rows):
    spark.createDataFrame(rows, likeness.ATOM).write.parquet(scratch)
    return spark.read.parquet(scratch)


@pytest.mark.parametrize("stretch", [2000, 60])
def test_nearest_match_brute_force(spark, scratch, monkeypatch, stretch):
    monkeypatch.setattr(likeness, "STRETCH", stretch)
    chance = random.Random(5)
    found = courses(chance, 200)
    found[150:] = [found[0]] * 50  # many alike
    files = ["a"] * 70 + [chance.choice("bcdefgh") for _ in range(130)]
    rows = [(f, "S", i, 0, c.ravel().tolist()) for i, (f, c) in enumerate(zip(files, found, strict=True))]
    got: dict[int, list] = {}
    for r in likeness.similar_atom_scenarios(stored(spark, scratch, rows)).orderBy("rank").collect():
        assert r.source_path != r.neighbour_source_path
        assert np.isclose(r.distance, plainly(found[r.ego_id].tolist(), found[r.neighbour_ego_id].tolist()))
        got.setdefault(r.ego_id, []).append((r["rank"], r.distance, r.neighbour_ego_id))
    hits = []
    for i, course in enumerate(found):
        ranks, near, others = zip(*got[i], strict=True)
        assert ranks == tuple(range(1, 11)) and list(near) == sorted(near) and len(set(others)) == 10
        exact = likeness.distances(course, [c for c, f in zip(found, files, strict=True) if f != files[i]])
        hits.append(np.mean(np.array(near) <= np.sort(exact)[9] + 1e-9))
    assert np.mean(hits) >= 0.9


def test_few_and_no_atoms(spark, scratch):
    two = stored(spark, f"{scratch}/two", [("a", "S", 1, 0, [1.0] * 6), ("b", "S", 1, 0, [2.0] + [1.0] * 5 + [2.0] + [1.0] * 5)])
    assert sorted(tuple(r) for r in likeness.similar_atom_scenarios(two).collect()) == [("a", 1, 0, "b", 1, 0, 1, 2 / 3), ("b", 1, 0, "a", 1, 0, 1, 2 / 3)]
    none = stored(spark, f"{scratch}/none", [])
    assert likeness.similar_atom_scenarios(none).count() == 0
    assert likeness.scenario_embeddings(none, likeness.choose_landmarks(none)).count() == 0


def test_vectors_keep_distances(spark, scratch):
    chance = random.Random(6)
    calm = [np.repeat(c[:2], chance.randint(2, 9), axis=0) for c in courses(chance, 300)]  # traffic changes slowly
    calm[1] = calm[0]
    found = stored(spark, scratch, [(f"file {i // 3}", "S", i, 0, c.ravel().tolist()) for i, c in enumerate(calm)])
    landmarks = likeness.choose_landmarks(found)
    rows = likeness.scenario_embeddings(found, landmarks).orderBy("ego_id").collect()
    assert all(len(r.embedding) == 64 and np.isfinite(r.embedding).all() for r in rows)
    assert rows[0].embedding == rows[1].embedding
    trained = {r.source_path: r.trained for r in rows}
    assert all(trained[r.source_path] == r.trained for r in rows) and 20 <= sum(not t for t in trained.values()) < 100
    assert likeness.quality(found, landmarks) >= 0.8
    shuffled = likeness.choose_landmarks(found.orderBy(F.rand(1)))
    assert {r.ego_id for r in shuffled.collect()} == {r.ego_id for r in landmarks.collect()}
