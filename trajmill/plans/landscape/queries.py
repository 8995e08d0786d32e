"""Free-energy landscape queries. Landscapes use 32 x 32 bins over each system's range, with energies in kJ/mol."""

from pyspark.sql import DataFrame, SparkSession

from trajmill.campaign import Campaign
from trajmill.operators import clustering, series
from trajmill.scratch import materialize


def pc_series_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each system's two stored projection series on time to form 2D points."""
    return Campaign.from_tables(spark, data_dir).stored_projections()


def pc_cosine_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each system's cosine content. Values near 1 suggest random diffusion, which invalidates the landscape."""
    return series.compute_cosine_content(pc_series_combine(spark, data_dir))


def conformation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to one of four conformational states using per-system k-means."""
    return clustering.cluster_points(materialize(pc_series_combine(spark, data_dir)))
