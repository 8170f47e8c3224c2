"""Customer segmentation by account count, address count and total balance."""

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, floor, lit, stddev_pop, struct

from bankfolio.functions.numbers import signed_log
from bankfolio.operators.customers import (
    customer_ids,
    with_account_totals,
    with_address_counts,
)
from bankfolio.sources.filesystem import read_json, write_json
from bankfolio.sources.scratch import materialize, store_path
from bankfolio.sources.warehouse import Warehouse

MEASURES = ("accountRows", "addressRows", "totalBalance")

CELL_WIDTH = 0.05
_KMEANS_RESTARTS = 3


def _standardize_measures(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (signed_log(F.col(measure)) - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for measure, mean, stddev in zip(MEASURES, means, stddevs)
    ]


def _fit_centroids(cells: DataFrame, k: int) -> list[list[float]]:
    """Return the centroids of the best weighted k-means run, or the points if `k` or fewer."""
    first_cells = cells.select("features").take(k + 1)
    if len(first_cells) <= k:
        return sorted(cell.features.toArray().tolist() for cell in first_cells)
    models = [
        KMeans(k=k, seed=seed, weightCol="customers", maxIter=50, tol=0.005).fit(cells)
        for seed in range(_KMEANS_RESTARTS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for the log-transformed measures, and centroids in the scaled space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, customers: DataFrame, segments: int, cell_width: float = CELL_WIDTH
    ) -> "Segmentation":
        """Cluster customers on the `MEASURES` columns.

        Customers are first binned into grid cells `cell_width` standard deviations wide. K-means
        then runs on the weighted cells, whose count depends on that width and is largely
        independent of the number of customers.
        """
        log_measures = [signed_log(F.col(measure)) for measure in MEASURES]
        count, means, stddevs = customers.agg(
            F.count("*"),
            array(*map(avg, log_measures)),
            array(*map(stddev_pop, log_measures)),
        ).first()
        if not count:
            origin = [0.0] * len(MEASURES)
            return cls(means=origin, deviations=origin, centres=[origin])
        features = _standardize_measures(means, stddevs)
        cell_centroid = array_to_vector(array(*map(avg, features)))
        cells = (
            customers.groupBy(
                array(*[floor(col / cell_width) for col in features]).alias("at")
            )
            .agg(cell_centroid.alias("features"), F.count("*").alias("customers"))
            .orderBy("at")
        )
        return cls(means, stddevs, _fit_centroids(materialize(cells), segments))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        return cls(**read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    def segment(self) -> Column:
        """Return the index of the nearest centroid as an expression over the `MEASURES` columns."""
        features = _standardize_measures(self.means, self.deviations)
        distances = [
            struct(
                sum((col - coord) ** 2 for col, coord in zip(features, centroid)).alias(
                    "distance"
                ),
                lit(index).alias("segment"),
            )
            for index, centroid in enumerate(self.centres)
        ]
        return array_min(array(*distances))["segment"]


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    refit: bool = True,
    segments: int = 6,
    cell_width: float = CELL_WIDTH,
) -> DataFrame:
    """Assign every customer to a segment so that analysts can compare similar customers.

    Segments are k-means clusters of the log-transformed, standardized `MEASURES`.
    """
    warehouse = Warehouse(spark, data_dir)
    totals = with_account_totals(customer_ids(warehouse.customers), warehouse.accounts)
    customers = with_address_counts(totals, warehouse.addresses).select(
        "customerId", *MEASURES
    )
    path = store_path(spark, store_dir, "segmentation.json")
    if refit:
        customers = materialize(customers)
        Segmentation.fit(customers, segments, cell_width).save(spark, path)
    return customers.withColumn("segment", Segmentation.load(spark, path).segment())
