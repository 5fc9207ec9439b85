from pyspark.sql import functions as F

from adsight.plans import reports


def test_estimates_of_small_groups_stay_within_five_percent(spark):
    """Five thousand groups of 1 to 20 users, where one user is more than 5 %."""
    rows = spark.range(5000).select("id", F.explode(F.sequence(F.lit(0), F.col("id") % 20)).alias("n"))
    users = rows.withColumn("user_id", F.concat_ws("-", "id", "n"))
    found = users.groupBy("id").agg(reports._estimated_users(), F.count("*").alias("exact"))
    assert found.where("abs(users_estimate - exact) > 0.05 * exact").count() == 0
