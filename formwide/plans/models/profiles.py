"""Summarize the hundreds of baseline options with k-means clustering or principal component analysis.

Both encode a form as a binary vector, with 1 for each selected option and 0 otherwise.
"""

import math

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwide.conventions import BASELINE
from formwide.operators.choices import (
    cross_tabulate,
    number_options,
    build_option_baskets,
)
from formwide.operators.dictionary import CODE, select_kind
from formwide.scale.scratch import materialize, resolve_output_folder
from formwide.scale.small import nested_literal, count_small, create_local_df
from formwide.scale.threads import map_concurrently
from formwide.study import Source, Study

# K-means can converge to a poor local optimum, so it is run with several seeds.
KMEANS_RESTARTS = 4

MIN_TASKS = 4
VECTORS_PER_TASK = 200_000

# Components with variance below this threshold are floating-point noise.
MIN_VARIANCE = 1e-9


def _build_baskets(study: Study) -> tuple[DataFrame, DataFrame]:
    """Return the numbered baseline options, and a basket of selected options for each form that has any."""
    options = select_kind(study.entries(BASELINE), CODE)
    numbered_options = number_options(options)
    return numbered_options, materialize(
        build_option_baskets(study.cells(options), numbered_options)
    )


def _dot_product(weights: Column) -> Column:
    """Sum the ``weights`` of a form's selected options."""
    return F.aggregate(
        "options", F.lit(0.0), lambda acc, option: acc + F.get(weights, option)
    )


def _write_option_matrix(
    matrix: np.ndarray,
    numbered_options: DataFrame,
    row_name: str,
    value_name: str,
    folder: str,
) -> None:
    values = (
        (row + 1, option, float(value))
        for (row, option), value in np.ndenumerate(matrix)
    )
    table = create_local_df(
        numbered_options.sparkSession,
        values,
        f"{row_name} int, option_no int, {value_name} double",
    )
    table.join(numbered_options, "option_no").select(
        row_name, "input_id", "column_name", value_name
    ).write.parquet(folder)


def _cluster_baskets(baskets: DataFrame, n_options: int, k: int) -> DataFrame:
    """Assign a ``cluster`` to each basket, with ``k`` capped at the number of distinct baskets."""
    distinct_baskets = materialize(
        baskets.groupBy("options").agg(F.count("*").alias("weight"))
    )
    n_distinct = distinct_baskets.count()
    if n_distinct < 2:
        return baskets.withColumn("cluster", F.lit(0))
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, range(n_options))), "ticks", "features"
    )

    def vectorize(df: DataFrame) -> DataFrame:
        return vectorizer.transform(
            df.withColumn("ticks", F.col("options").cast("array<string>"))
        )

    # Initial centroids are sampled by partition and row, so partitioning and row order must depend only on the data.
    n_partitions = max(math.ceil(n_distinct / VECTORS_PER_TASK), MIN_TASKS)
    training = vectorize(
        distinct_baskets.repartition(n_partitions, "options").sortWithinPartitions(
            "options"
        )
    )
    k = min(k, n_distinct)

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k, initMode="random", seed=seed, maxIter=50, tol=0.01, weightCol="weight"
        ).fit(training)

    models = map_concurrently(baskets.sparkSession, fit, range(KMEANS_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered = best_model.transform(vectorize(baskets)).select(
        "form_id", "options", F.col("prediction").alias("cluster")
    )
    return _fill_empty_clusters(materialize(clustered), k)


def _fill_empty_clusters(clustered: DataFrame, k: int) -> DataFrame:
    """Split distinct baskets off mixed clusters until there are ``k`` clusters, since k-means may return fewer."""
    while True:
        cluster_bounds = clustered.groupBy("cluster").agg(
            F.min("options").alias("first"), F.max("options").alias("last")
        )
        clusters = sorted(cluster_bounds.collect())
        if len(clusters) >= k:
            return clustered
        basket_to_move = next(
            cluster["last"]
            for cluster in clusters
            if cluster["first"] != cluster["last"]
        )
        new_cluster = F.when(
            F.col("options") == nested_literal(basket_to_move, "array<int>"),
            clusters[-1].cluster + 1,
        )
        clustered = clustered.withColumn(
            "cluster", new_cluster.otherwise(F.col("cluster"))
        )


def respondent_profiles(
    spark: SparkSession, source: Source, output: str | None = None, k: int = 4
) -> DataFrame:
    """Cluster the baseline forms into ``k`` profiles with k-means, numbered by descending size.

    Returns each form's profile and its squared distance to the profile's centroid. Also writes the centroids:
    the proportion of each profile's forms that selected each option.
    """
    numbered_options, baskets = _build_baskets(Study.of(spark, source))
    n_options = count_small(numbered_options)
    clustered = _cluster_baskets(baskets, n_options, k)
    sizes = clustered.groupBy("cluster").agg(
        F.count("*").alias("n_forms"), F.min("form_id").alias("first_form")
    )
    ranked = sorted(sizes.collect(), key=lambda row: (-row.n_forms, row.first_form))
    rank_by_cluster = {row.cluster: rank for rank, row in enumerate(ranked)}
    centroids = np.zeros((len(ranked), n_options))
    option_counts = (
        clustered.select("cluster", F.explode("options").alias("option"))
        .groupBy("cluster", "option")
        .count()
    )
    for cluster, option, count in option_counts.collect():
        centroids[rank_by_cluster[cluster], option] = (
            count / ranked[rank_by_cluster[cluster]].n_forms
        )
    _write_option_matrix(
        centroids,
        numbered_options,
        "profile",
        "share",
        f"{resolve_output_folder(spark, output, 'profiles')}/shares",
    )

    profile = F.array_position(
        nested_literal(list(rank_by_cluster), "array<int>"), F.col("cluster")
    ).cast("int")
    centroid = F.get(
        nested_literal(centroids.tolist(), "array<array<double>>"), F.col("profile") - 1
    )
    squared_norm = F.get(
        nested_literal((centroids**2).sum(axis=1).tolist(), "array<double>"),
        F.col("profile") - 1,
    )
    distance = F.greatest(
        F.size("options") - 2 * _dot_product(centroid) + squared_norm, F.lit(0.0)
    )
    profiled = clustered.withColumn("profile", profile)
    return profiled.select(
        "form_id",
        F.size("options").alias("n_options"),
        "profile",
        distance.alias("distance"),
    )


def answer_components(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    n_components: int = 3,
) -> DataFrame:
    """Return each baseline form's scores on the top principal components, and write the loadings.

    Spark computes the option co-occurrence counts. Only the resulting square matrix is decomposed on the driver.
    """
    numbered_options, baskets = _build_baskets(Study.of(spark, source))
    means, covariance = _compute_mean_and_covariance(
        baskets, count_small(numbered_options)
    )
    variances, eigenvectors = np.linalg.eigh(covariance)
    top_indices = [
        i for i in np.argsort(-variances)[:n_components] if variances[i] >= MIN_VARIANCE
    ]
    loadings = eigenvectors[:, top_indices].T
    # A component's sign is arbitrary; make its largest absolute loading positive so that results are deterministic.
    for loading in loadings:
        loading *= np.sign(loading[np.abs(loading).argmax()])
    folder = f"{resolve_output_folder(spark, output, 'components')}/loadings"
    _write_option_matrix(loadings, numbered_options, "component", "loading", folder)

    components = nested_literal(
        [
            {
                "component": component_no,
                "variance": variance,
                "loadings": loading.tolist(),
                "offset": loading @ means,
            }
            for component_no, (variance, loading) in enumerate(
                zip(variances[top_indices], loadings), start=1
            )
        ],
        "array<struct<component:int, variance:double, loadings:array<double>, offset:double>>",
    )

    def project(component: Column) -> Column:
        score = _dot_product(component["loadings"]) - component["offset"]
        return component.dropFields("loadings", "offset").withField("score", score)

    return baskets.select("form_id", F.inline(F.transform(components, project)))


def _compute_mean_and_covariance(
    baskets: DataFrame, n_options: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and sample covariance matrix of the option indicators."""
    n_forms = baskets.count()
    counts = cross_tabulate(baskets, n_options).toArrow()
    cooccurrence = np.zeros((n_options, n_options))
    cooccurrence[counts["option_a"].to_numpy(), counts["option_b"].to_numpy()] = counts[
        "n_forms"
    ].to_numpy()
    means = cooccurrence.diagonal() / max(n_forms, 1)
    return means, (cooccurrence - n_forms * np.outer(means, means)) / max(
        n_forms - 1, 1
    )
