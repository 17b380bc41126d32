import numpy as np

from inboxlens.llm.binary_codes import estimate, near_duplicate_vectors, rotation


def test_estimates_are_unbiased_and_within_their_bounds():
    draw = np.random.default_rng(0)
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in draw.standard_normal((2, 400, 64)))
    error, inside = [], []
    for seed in range(20):
        a, b = x @ rotation(64, seed), y @ rotation(64, seed)
        guess, bound = estimate(np.where(a >= 0, 1.0, -1.0), np.abs(a).sum(1) / 8, b, 4.0)
        error.append(np.diag(guess) - (x * y).sum(1))
        inside.append(np.abs(error[-1]) <= bound[:, 0])
    assert abs(np.mean(error)) < 0.003
    assert np.mean(inside) > 0.999


def test_links_and_groups_against_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((300, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    noise = draw.standard_normal((300, 32)) / 32**0.5
    vectors = np.concatenate([base, base + 0.4 * noise, base[:1] + 0.1 * draw.standard_normal((400, 32)) / 32**0.5, base[:5]])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] * 32, [1.0] * 7]
    rows += [(10_000 + k, v) for k, v in enumerate(odd)] + [(None, [1.0] * 32)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as copies", "2 as home")
    found = {r.vec_id: r for r in near_duplicate_vectors(frame).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = np.array([found[k].n_links for k in range(len(vectors))])
    assert (got <= links).all() and got.sum() >= 0.95 * links.sum()
    assert {found[k].component_id for k in range(600, 1000)} == {0} and found[1000].component_id == 0
    assert found[0].kept and not found[600].kept
    assert all((found[10_000 + k].n_links, found[10_000 + k].component_id) == (0, 10_000 + k) for k in range(len(odd)))
    assert found[None].component_id is None


def test_all_links_inside_a_large_group_are_counted(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((4000, 32))
    vectors = np.concatenate([base, base[:1] + 0.25 * np.linalg.norm(base[0]) * draw.standard_normal((2000, 32)) / 32**0.5])
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = int((unit @ unit.T >= 0.9).sum()) - len(vectors)
    got = sum(r.n_links for r in near_duplicate_vectors(frame).collect())
    assert 0.999 * links <= got <= links


def test_vectors_are_compared_with_others_of_their_size(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.1, 0.0]), (6, [1.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 0, 6)}


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
