"""Near vectors against brute force: pairs near the threshold in several dimensions, groups, copies and odd vectors."""

import numpy as np
import pytest

from churnflow.llm.embeddings import near_vector_groups

SCHEMA = "vec_id long, embedding array<float>, piece string"


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "clash") for i, v in enumerate(vectors)], SCHEMA).repartition(4)


@pytest.mark.parametrize("dimension", [64, 128, 384])
def test_most_pairs_just_above_the_threshold_are_found(spark, dimension):
    draw = np.random.default_rng(dimension)
    x, z = draw.standard_normal((2, 400, dimension))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z -= (z * x).sum(axis=1, keepdims=True) * x
    z /= np.linalg.norm(z, axis=1, keepdims=True)
    cosine = np.linspace(0.951, 0.97, 400)[:, None]
    got = near_vector_groups(rows_of(spark, [*x, *(cosine * x + np.sqrt(1 - cosine**2) * z)])).collect()
    found = sum(r["component_id"] == r["vec_id"] - 400 for r in got)
    assert found >= 0.95 * 400 and max(r["n_links"] for r in got) == 1


@pytest.mark.parametrize("dimension", [3, 64, 128])
def test_no_pair_at_the_threshold_is_missed(spark, dimension):
    draw = np.random.default_rng(dimension)
    x, z = draw.standard_normal((2, 1500, dimension))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z -= (z * x).sum(axis=1, keepdims=True) * x
    z /= np.linalg.norm(z, axis=1, keepdims=True)
    vectors = np.array([*x, *(0.95001 * x + np.sqrt(1 - 0.95001**2) * z)], np.float32)
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = sorted(near_vector_groups(rows_of(spark, vectors)).collect())
    assert links.min() >= 1 and [r["n_links"] for r in got] == links.tolist()


def test_groups_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((12, 64))
    vectors = [c + 0.1 * draw.standard_normal(64) for c in centres for _ in range(12)] + list(3 * centres) + list(centres[:5])
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = np.arange(len(unit))
    for _ in want:
        want = np.array([want[row].min() for row in near])
    got = sorted(near_vector_groups(rows_of(spark, vectors)).collect())
    assert [r["component_id"] for r in got] == want.tolist()
    assert [r["n_links"] for r in got] == (near.sum(axis=1) - 1).tolist()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    vectors = [None, [], [0, 0, 0], [1, None, 1], [1, nan, 1], [1, inf, 1], [1, 2, 3], [2, 4, 6], [1, 2], [1, 2], [5], [7], [1, 2, 3]]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vector_groups(rows_of(spark, vectors)).collect()}
    assert got == {**{i: (0, i) for i in range(6)}, 6: (2, 6), 7: (2, 6), 12: (2, 6), 8: (1, 8), 9: (1, 8), 10: (1, 10), 11: (1, 10)}
    assert near_vector_groups(rows_of(spark, [[1]]).limit(0)).count() == 0
