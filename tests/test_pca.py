"""PCA against NumPy: orthonormal loadings, eigenvalues, uncentred projection."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.plans import biopsies


def test_biopsy_components_match_numpy(spark, tables_small):
    fit, rows = biopsies.fit_biopsy_pca(spark, tables_small)
    x = rows.select(*biopsies.MEASUREMENTS).toPandas().to_numpy(float)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1][:10]
    comps = np.array(fit.components)
    assert np.allclose(comps @ comps.T, np.eye(10), atol=1e-9)
    assert np.allclose(fit.eigenvalues, vals[order], rtol=1e-6)
    for i, j in enumerate(order[:5]):
        v = vecs[:, j] * np.sign(vecs[np.argmax(np.abs(vecs[:, j])), j])
        assert np.allclose(comps[i], v, atol=1e-6)
        assert comps[i][np.argmax(np.abs(comps[i]))] > 0
    assert fit.ratios == pytest.approx(list(vals[order] / np.trace(np.cov(x, rowvar=False))), rel=1e-6)
    proj = fit.project(rows, "vec").select("scores").toPandas()["scores"]
    got = np.array([np.asarray(p) for p in proj])
    assert np.allclose(got, x @ comps.T, rtol=1e-8, atol=1e-6)
