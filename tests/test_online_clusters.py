"""Online clustering covers many training files with one aggregation."""

import numpy as np

from lodestar.streaming import online


def test_online_clusters_take_fewer_jobs_than_files(spark, monkeypatch):
    """Centres move a little from file to file; sums are those of every point assigned by itself."""
    asked = []
    aggregate = online._FileSums._aggregate
    monkeypatch.setattr(online._FileSums, "_aggregate", lambda self, first, centres: (asked.append(first), aggregate(self, first, centres)))
    points = np.random.default_rng(1).normal(size=(8, 50, 3))
    rows = [(f, x.tolist()) for f in range(8) for x in points[f]]
    sums = online._FileSums(spark.createDataFrame(rows, "nth int, features array<double>").coalesce(2), 2, 3)
    for f in range(8):
        centres = np.array([[-1.0, 0, 0], [1.0 + f / 1000, 0, 0]])
        near = ((points[f][:, None] - centres) ** 2).sum(2).argmin(1)
        total, counts = sums.of(f, centres)
        assert counts.tolist() == [(near == j).sum() for j in range(2)]
        assert np.allclose(total, [points[f][near == j].sum(0) for j in range(2)])
    assert len(asked) < 8
