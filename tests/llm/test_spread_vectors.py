import numpy as np

from gavel.llm import vectors
from gavel.llm.vectors import Layout, Tiles, group_count, link_vectors


def test_a_vector_is_sent_once_per_group_however_many_blocks_it_may_touch():
    assert group_count(2_000_000, 64, 200) == 20
    assert group_count(20_000_000, 64, 200) == 153  # a group fills its 64 MB
    assert group_count(10, 64, 200) == group_count(0, 64, 200) == 1
    points = np.random.default_rng(5).normal(size=(4000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tiles = Tiles(np.eye(64))
    tiles.grow(points, 20)
    first = np.arange(tiles.tiles + 1)
    layout = Layout(tiles, first, first[:-1] * 8 // tiles.tiles, 0.32)
    touched = sum(len(at) for _, at in tiles.within(points, 0.32)) / len(points)
    assert touched > 50 and layout.groups_near(points).sum(axis=1).max() <= 8


def test_links_between_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 50)
    monkeypatch.setattr(vectors, "GROUP_BYTES", 150 * 64 * 8)
    r = np.random.default_rng(6)
    x = r.normal(size=(1200, 64))
    x[600:] = x[r.integers(0, 600, 600)] + r.normal(size=(600, 64)) * r.choice([0.1, 0.25, 0.33], (600, 1))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert 300 < linked.sum() < 5000
    got = link_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")).collect()
    assert {r["vec_id"]: r["n_links"] for r in got} == dict(enumerate(linked.sum(axis=1)))
    component = {r["vec_id"]: r["component_id"] for r in got}
    assert all(component[i] == component[j] for i, j in zip(*np.nonzero(linked)))
