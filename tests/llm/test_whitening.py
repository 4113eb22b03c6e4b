"""Whitening against numpy's eigenvectors, on vectors made up for these tests."""

import numpy as np
import pytest

from clicktide.llm import whitening


def matrices():
    draw = np.random.default_rng(1)
    for size in (1, 2, 3, 10, 64):
        data = draw.standard_normal((200, size)) * draw.uniform(0.01, 100, size)
        yield data.T @ data
    turned, _ = np.linalg.qr(draw.standard_normal((12, 12)))
    yield turned @ np.diag([5, 5, 5, 4, 4, 1, 1, 1, 0, 0, 0, 0.0]) @ turned.T
    yield turned @ np.diag([5, 5 - 1e-9, 5 - 1e-6, *range(9)]) @ turned.T
    yield np.diag([3.0, 1, 3, 2, 0])
    yield np.zeros((4, 4))
    yield np.ones((6, 6))


@pytest.mark.parametrize("matrix", [*matrices()])
def test_eigenvalues_and_unit_vectors(matrix):
    matrix = (matrix + matrix.T) / 2
    count = min(8, len(matrix))
    values, vectors = whitening.leading_components(matrix, count)
    scale = max(np.abs(matrix).max(), 1)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-13 * scale * 10)
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * scale * 10)


def table(spark, path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n int").write.parquet(
        f"{path}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, str(path)).collect()


def test_whitened_rows_match_plain_algebra(spark, tmp_path):
    draw = np.random.default_rng(2)
    data = (draw.standard_normal((300, 12)) @ draw.standard_normal((12, 12))).astype(np.float32)
    bad = [None, [float("nan")] * 12, [1.0, None] * 6, [float("inf")] + [0.0] * 11, []]
    rows = [(i, row.tolist(), None, i) for i, row in enumerate(data)]
    found = table(spark, tmp_path, rows + [(900 + i, v, 1, None) for i, v in enumerate(bad)])
    whole = np.floor(data.astype(float) * 1024).astype(int) + 100_000
    centred = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(whole))
    expected = (centred @ axes / np.sqrt(values))[:, ::-1]
    assert len(found) == 300 * 8 and {row.n for row in found} == {300}
    signs = {}
    for row in found:
        plain = expected[row.vec_id, row.component - 1]
        signs.setdefault(row.component, np.sign(plain * row.whitened))
        assert row.whitened == pytest.approx(plain * signs[row.component], abs=1e-9)
        assert row.explained == pytest.approx(values[-row.component] / values.sum())
        apart = [300 * int(x) - int(s) for x, s in zip(whole[row.vec_id], whole.sum(axis=0))]
        assert row.deviation == sum(a * a for a in apart)
        assert row.identity_error < 1e-9


def test_equal_vectors_several_lengths_and_an_empty_table(spark, tmp_path):
    rows = [(1, [1.0, 2.0], 0, 0), (1, [1.0, 2.0], 0, 0), (None, [1.0, 2.0], 0, 0),
            (4, [0.0], 0, 0), (5, [2.0], 0, 0)]
    found = table(spark, tmp_path / "few", rows)
    same = [row for row in found if row.vec_id in (1, None)]
    assert len(same) == 6 and {(r.n, r.deviation, r.whitened, r.explained) for r in same} == {
        (3, 0, None, 0.0)}
    assert sorted(abs(row.whitened) for row in found if row.vec_id in (4, 5)) == [1, 1]
    assert table(spark, tmp_path / "none", []) == []


def test_deviations_beyond_64_bits_are_null():
    vectors = np.array([[100_000], [2]])
    assert whitening.exact_squares(vectors, 10 ** 6, [4 * 10 ** 6]) == [None, 4 * 10 ** 12]
    assert whitening.exact_squares(vectors, 10 ** 15, [2 * 10 ** 15]) == [None, 0]
