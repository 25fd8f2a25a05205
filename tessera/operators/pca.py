"""Principal component analysis and its reports.

The fit is Spark MLlib's ``PCA``: one distributed pass builds the d x d
covariance matrix, which is decomposed on the driver (d is the number of
features, so this is bounded by width, not rows).  Components are unit
eigenvectors of the sample covariance (divisor n - 1), ordered by falling
eigenvalue.  An eigenvector's sign is arbitrary, so each component is
flipped to make its largest-magnitude loading positive; the same signs are
applied to projections.  Projection multiplies the raw, uncentred vector by
the components, as MLlib does.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class PCAFit:
    model: object
    names: list[str]
    components: list[list[float]]  # k vectors of length d, sign-fixed
    signs: list[float]
    ratios: list[float]
    eigenvalues: list[float]
    trace: float

    def loadings(self, spark: SparkSession) -> DataFrame:
        """``component`` (1-based), ``feature``, ``loading``."""
        rows = [(i + 1, n, float(v)) for i, comp in enumerate(self.components) for n, v in zip(self.names, comp)]
        return spark.createDataFrame(rows, "component int, feature string, loading double")

    def explained_variance(self, spark: SparkSession) -> DataFrame:
        """``component``, ``eigenvalue``, ``ratio`` (eigenvalue over the covariance trace)."""
        rows = [(i + 1, float(e), float(r)) for i, (e, r) in enumerate(zip(self.eigenvalues, self.ratios))]
        return spark.createDataFrame(rows, "component int, eigenvalue double, ratio double")

    def project(self, df: DataFrame, features: str = "features", output: str = "scores") -> DataFrame:
        """``df`` with ``scores``: the dot products of each raw vector with the components."""
        raw = vector_to_array(F.col("_pca"), "float64")
        signs = F.array(*[F.lit(float(s)) for s in self.signs])
        self.model.setInputCol(features).setOutputCol("_pca")
        out = self.model.transform(df)
        return out.withColumn(output, F.zip_with(raw, signs, lambda a, b: a * b)).drop("_pca")


def fit_pca(df: DataFrame, k: int, names: Sequence[str], features: str = "features") -> PCAFit:
    """Fit the top-``k`` components of the vector column ``features``."""
    model = PCA(k=k, inputCol=features, outputCol="_pca").fit(df)
    pc = model.pc.toArray()  # d x k
    comps, signs = [], []
    for j in range(pc.shape[1]):
        col = [float(v) for v in pc[:, j]]
        big = max(range(len(col)), key=lambda i: abs(col[i]))
        s = 1.0 if col[big] >= 0 else -1.0
        signs.append(s)
        comps.append([s * v for v in col])
    ratios = [float(r) for r in model.explainedVariance.toArray()]
    variances = df.select(Summarizer.variance(F.col(features)).alias("v")).first()["v"].toArray()
    trace = float(sum(variances))
    return PCAFit(model, list(names), comps, signs, ratios, [r * trace for r in ratios], trace)
