"""Each query starts a live table in a new directory, processes all available input and returns the table's contents."""

from pyspark.sql import DataFrame, SparkSession

from trajmill.campaign import Campaign
