"""Clustering and projection on numeric feature columns, fitted with MLlib and
applied with native column expressions.

Fitting is distributed (MLlib runs each k-means iteration and the covariance
of PCA as aggregates over the partitions); only model parameters - a few
centres, means and component vectors - come back to the driver. Applying a
model is then plain arithmetic on columns, so scoring stays inside
whole-stage code generation and needs no vector column or Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.workspace import shared_root

FEATURES = "features"


def assemble(df: DataFrame, columns: Sequence[str], output: str = FEATURES) -> DataFrame:
    """Pack numeric columns into one vector column (NULLs are an error)."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error").transform(df)


def squared_distance(columns: Sequence[str], centre: Sequence[float]) -> Column:
    """Squared Euclidean distance of each row's features to ``centre``."""
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(columns, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest_centre(columns: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre; on equal distance the lower index wins."""
    distances = [squared_distance(columns, c) for c in centres]
    if len(distances) == 1:
        return F.lit(0)
    best = F.least(*distances)
    expr = F.when(distances[0] == best, F.lit(0))
    for i, d in enumerate(distances[1:], start=1):
        expr = expr.when(d == best, F.lit(i))
    return expr.cast("int")


def within_cluster_cost(df: DataFrame, columns: Sequence[str], centres: Sequence[Sequence[float]]) -> float:
    """Sum over rows of the squared distance to the nearest centre, in one aggregate."""
    distances = [squared_distance(columns, c) for c in centres]
    nearest = distances[0] if len(distances) == 1 else F.least(*distances)
    value = df.agg(F.sum(nearest)).first()[0]
    return float(value) if value is not None else 0.0


def single_cluster_cost(df: DataFrame, columns: Sequence[str]) -> float:
    """Exact cost of one cluster: rows times the sum of the population variances."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.var_pop(F.col(c)).alias(f"v{i}") for i, c in enumerate(columns)]
    row = df.agg(*aggs).first()
    if not row["n"]:
        return 0.0
    return float(row["n"]) * sum(float(row[f"v{i}"] or 0.0) for i in range(len(columns)))


def fit_kmeans(
    vectors: DataFrame, k: int, seed: int, max_iter: int = 300, features: str = FEATURES
) -> tuple[list[list[float]], float | None]:
    """k-means centres, sorted in lexicographic order of their coordinates,
    and the within-cluster sum of squares when the fit converged.

    Iterates until no centre moves (by more than 1e-9) or ``max_iter`` rounds, so
    a converged result is a fixed point: each centre is the mean of the rows
    nearest to it. Sorting makes cluster numbers independent of the
    initialisation order.

    MLlib sums the squared distances in the pass that assigns rows to the
    centres it is about to update. Once no centre moves, those are the final
    centres, so the reported cost is exact; without convergence it belongs to
    the previous centres and ``None`` is returned instead.
    """
    model = KMeans(k=k, maxIter=max_iter, seed=seed, tol=1e-9, featuresCol=features).fit(vectors)
    centres = sorted([[float(x) for x in c] for c in model.clusterCenters()])
    summary = model.summary
    converged = summary.numIter < max_iter
    return centres, float(summary.trainingCost) if converged else None


def fit_centres(
    vectors: DataFrame, k: int, seed: int, max_iter: int = 300, features: str = FEATURES
) -> list[list[float]]:
    """The sorted centres of :func:`fit_kmeans`."""
    return fit_kmeans(vectors, k, seed, max_iter, features)[0]


def elbow_curve(
    df: DataFrame,
    columns: Sequence[str],
    ks: Iterable[int],
    seed: int,
    max_iter: int = 300,
    parallelism: int = 4,
) -> list[tuple[int, float]]:
    """``(k, within-cluster sum of squares)`` for each k.

    k = 1 is computed exactly from the variances (MLlib needs k >= 2). A
    converged fit brings its own cost; otherwise one more aggregate measures
    the rows against the final centres. Only the feature vectors are persisted,
    which every k-means round reads again; the columns they are made of lie in
    the checkpoint folder.

    The fits are independent, so up to ``parallelism`` of them are submitted
    at once from driver threads (as MLlib's model selection does). Each
    k-means round is a short job; running several side by side keeps the
    executors busy between rounds. Every fit keeps its own seed, so results
    do not depend on the order in which they finish.
    """
    shared_root(df.sparkSession)
    points = df.select(*columns).checkpoint()
    vectors = assemble(points, columns).select(FEATURES).persist(StorageLevel.MEMORY_AND_DISK)

    def cost_at(k: int) -> tuple[int, float]:
        if k == 1:
            return 1, single_cluster_cost(points, columns)
        centres, cost = fit_kmeans(vectors, k, seed, max_iter)
        if cost is None:
            cost = within_cluster_cost(points, columns, centres)
        return k, cost

    try:
        vectors.count()
        ks = list(ks)
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(ks)))) as pool:
            return list(pool.map(inheritable_thread_target(points.sparkSession)(cost_at), ks))
    finally:
        vectors.unpersist()


def fit_principal_components(
    df: DataFrame, columns: Sequence[str], k: int
) -> tuple[list[float], list[list[float]]]:
    """Feature means and the first ``k`` principal directions of the centred data.

    Each direction is a unit vector; its sign is chosen so that its
    largest-magnitude coordinate is positive, which makes the projection
    unique. MLlib computes the covariance as one distributed aggregate.
    """
    means_row = df.agg(*[F.avg(F.col(c)).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    means = [float(means_row[f"m{i}"]) for i in range(len(columns))]
    model = PCA(k=k, inputCol=FEATURES, outputCol="_pca").fit(assemble(df.select(*columns), columns))
    matrix = model.pc.toArray()
    components = []
    for j in range(k):
        v = [float(matrix[i, j]) for i in range(len(columns))]
        lead = max(range(len(v)), key=lambda i: abs(v[i]))
        sign = -1.0 if v[lead] < 0 else 1.0
        components.append([sign * x for x in v])
    return means, components


def project(columns: Sequence[str], means: Sequence[float], component: Sequence[float]) -> Column:
    """Dot product of the centred features with one component."""
    terms = [(F.col(c) - F.lit(m)) * F.lit(w) for c, m, w in zip(columns, means, component) if w != 0.0]
    if not terms:
        return F.lit(0.0)
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out
