"""K-means laws on the project tables: nearest centres and centres at their rows' mean."""

from __future__ import annotations

import numpy as np

from tessera.plans import biopsies


def laws(points: np.ndarray, centres: np.ndarray, rel: float = 1e-4):
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    labels = d.argmin(axis=1)
    for k in range(len(centres)):
        mine = points[labels == k]
        assert len(mine) > 0, f"cluster {k} is empty"
        assert np.linalg.norm(mine.mean(axis=0) - centres[k]) <= rel * max(1.0, np.linalg.norm(centres[k]))


def test_biopsy_three_clusters(spark, tables_small):
    table = biopsies.biopsy_kmeans_three(spark, tables_small).toPandas()
    centres = table[table["feature"] != "_cost"].pivot(index="cluster", columns="feature", values="centre")
    centres = centres[biopsies.MEASUREMENTS].to_numpy()
    assert list(centres[:, 0]) == sorted(centres[:, 0])
    points = biopsies.biopsies(spark, tables_small).select(*biopsies.MEASUREMENTS).toPandas().to_numpy(float)
    laws(points, centres)
    costs = table[table["feature"] == "_cost"].sort_values("cluster")["centre"].to_numpy()
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert np.allclose(costs, [d.min(axis=1)[d.argmin(axis=1) == k].sum() for k in range(3)], rtol=1e-9)
