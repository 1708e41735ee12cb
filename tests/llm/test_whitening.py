import numpy as np
import pytest

from crewmap.llm.qdwh import eigenpairs, polar_factor
from crewmap.llm.whitening import (
    DriftMetrics,
    WhiteningModel,
    fit_whitening,
    measure_drift,
    whiten,
)
from tests.llm.embeddings import make_embeddings_df, invalid_vectors
from tests.support import values

SPECTRA = {
    "even": np.linspace(1, 2, 64),
    "graded": np.logspace(-14, 0, 40),
    "repeated": np.repeat([0.0, 1.0, 2.0], 9),
    "nearly equal": 1 + np.arange(20) * 1e-14,
    "one direction": np.eye(30)[0],
    "both signs": np.arange(-5.0, 6),
    "huge": np.arange(5) * 1e200,
    "nothing": np.zeros(4),
    "single": np.array([3.0]),
}


def random_orthogonal_matrix(size, seed=0):
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def reference_whitening(vectors, components):
    """Fit PCA on the distinct rows and return all rows whitened, plus the explained variance ratios."""
    distinct = np.unique(vectors, axis=0)
    centred = distinct - distinct.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    top_indices = np.argsort(-variances)[:components]
    whitened = (
        (vectors - distinct.mean(0))
        @ axes[:, top_indices]
        / np.sqrt(variances[top_indices])
    )
    return whitened, variances[top_indices] / variances.sum()


def assert_equal_up_to_signs(actual, expected):
    signs = np.sign((actual * expected).sum(0))
    np.testing.assert_allclose(actual * signs, expected, atol=1e-7)


def test_polar_factor_matches_svd():
    left = random_orthogonal_matrix(12, 1)
    right = random_orthogonal_matrix(12, 2)
    np.testing.assert_allclose(
        polar_factor(left * np.logspace(-6, 0, 12) @ right), left @ right, atol=1e-9
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(name):
    spectrum = np.sort(SPECTRA[name])[::-1]
    tolerance = 1e-13 * np.abs(spectrum).max()
    for seed in range(5):
        basis = random_orthogonal_matrix(len(spectrum), seed)
        matrix = basis * spectrum @ basis.T
        for count in (None, 3):
            eigenvalues, eigenvectors = eigenpairs(matrix, count)
            np.testing.assert_allclose(
                eigenvalues, spectrum[:count], rtol=0, atol=tolerance
            )
            np.testing.assert_allclose(
                matrix @ eigenvectors,
                eigenvectors * eigenvalues,
                rtol=0,
                atol=tolerance,
            )
            np.testing.assert_allclose(
                eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-13
            )


def test_eigenpairs_handles_shifts_equal_to_eigenvalues_of_small_integer_matrices():
    rng = np.random.default_rng(5)
    for size in [2, 3, 4, 5, 8] * 60:
        upper_triangle = np.triu(rng.integers(-1, 2, (size, size)))
        matrix = (upper_triangle + upper_triangle.T).astype(float)
        np.testing.assert_allclose(
            eigenpairs(matrix)[0], np.linalg.eigvalsh(matrix)[::-1], atol=1e-13
        )


def test_whitening_matches_numpy_reference_and_skips_invalid_vectors(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    vectors = (
        np.random.default_rng(1).standard_normal((300, 12))
        * np.arange(1, 13)
        @ random_orthogonal_matrix(12)
        + 1e6
    )
    vectors = np.vstack([vectors, np.tile(vectors[0], (150, 1))])
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(vectors.tolist()), *invalid_vectors(12), (None, None)]
    )
    model = fit_whitening(embeddings_df, 5)
    expected_vectors, expected_variance_ratios = reference_whitening(vectors, 5)
    assert model.count == 300 and model.identity_error < 1e-12
    np.testing.assert_allclose(model.explained, expected_variance_ratios)

    whitened_df = whiten(embeddings_df, model)
    assert len(whitened_df.columns) == len(embeddings_df.columns)
    assert (
        values(whitened_df.where("vec_id < 0 OR vec_id IS NULL"), "whitened")
        == [None] * 8
    )
    actual_vectors = values(
        whitened_df.where("vec_id >= 0").orderBy("vec_id"), "whitened"
    )
    assert_equal_up_to_signs(np.array(actual_vectors), expected_vectors)


def test_large_integers_do_not_lose_precision(spark):
    offsets = np.random.default_rng(2).integers(-9, 10, (50, 4)) * [1, 2, 3, 4]
    embeddings_df = make_embeddings_df(
        spark, enumerate((offsets + 2**61).tolist()), "BIGINT"
    )
    model = fit_whitening(embeddings_df)
    assert model.sums == tuple(int(total) + 50 * 2**61 for total in offsets.sum(0))
    actual = values(whiten(embeddings_df, model).orderBy("vec_id"), "whitened")
    assert_equal_up_to_signs(np.array(actual), reference_whitening(offsets, 4)[0])


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None, []], [None, None]),
        ([[1.0, 2.0]] * 2, [[], []]),
        (
            [[0.0, 0.0, 7.0], [3.0, 4.0, 7.0]],
            [pytest.approx([-1.0]), pytest.approx([1.0])],
        ),
    ],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    assert (
        values(
            whiten(embeddings_df, fit_whitening(embeddings_df, 16)).orderBy("vec_id"),
            "whitened",
        )
        == expected
    )


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    model = WhiteningModel(
        50,
        (50 * 2**61 + 1, -7),
        random_orthogonal_matrix(2),
        np.array([3.0, 0.1]),
        3.1,
        1e-15,
    )
    model.save(spark, tmp_path)
    with pytest.raises(FileExistsError):
        WhiteningModel(0, (), np.zeros((0, 0)), np.zeros(0), 0.0).save(spark, tmp_path)
    loaded_model = WhiteningModel.load(spark, tmp_path)
    new_df = make_embeddings_df(spark, [(1, [2**61 + 2, 5])], "BIGINT")
    np.testing.assert_equal(vars(loaded_model), vars(model))
    assert values(whiten(new_df, loaded_model), "whitened") == values(
        whiten(new_df, model), "whitened"
    )


def test_drift_metrics_match_moments_of_whitened_vectors(spark):
    def make_input_df(matrix):
        rows = list(enumerate(matrix.tolist()))
        return make_embeddings_df(spark, [*rows, *[rows[0]] * 100, *invalid_vectors(4)])

    rng = np.random.default_rng(6)
    baseline = rng.normal(0, [4, 3, 2, 1], (200, 4))
    drifted = rng.normal(5, [1, 3, 2, 4], (150, 4))
    model = fit_whitening(make_input_df(baseline), components=3)
    baseline_metrics = measure_drift(make_input_df(baseline), model)
    assert (
        baseline_metrics.count == 200
        and max(baseline_metrics.mean_shift, baseline_metrics.identity_error) < 1e-12
    )

    whitened = (drifted - baseline.mean(0)) @ model.axes / np.sqrt(model.variances)
    identity_error = np.abs(np.cov(whitened.T, bias=True) - np.eye(3)).max()
    expected = DriftMetrics(
        150,
        pytest.approx(np.abs(whitened.mean(0)).max()),
        pytest.approx(identity_error),
    )
    assert measure_drift(make_input_df(drifted), model) == expected
    assert measure_drift(
        make_embeddings_df(spark, invalid_vectors(4)), model
    ) == DriftMetrics(0, 0.0, 0.0)


@pytest.mark.parametrize(("kind", "largest"), [("INT", 2**31), ("BIGINT", 2**62)])
def test_signed_integer_sums_are_exact(spark, kind, largest):
    vectors = np.random.default_rng(7).integers(
        [-largest, -largest, 0], [0, largest, largest], (40, 3)
    )
    model = fit_whitening(
        make_embeddings_df(spark, list(enumerate(vectors.tolist())), kind)
    )
    assert model.sums == tuple(map(sum, vectors.T.tolist()))
