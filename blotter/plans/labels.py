"""Display labels for offense types and place descriptions.

A type takes its label from a label table when the keys agree after
normalising (underscores as spaces, letter case ignored); any other type,
and every place, is shown in title case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import normalised_label_key, title_case
from blotter.operators.ranking import first_per_key
from blotter.plans.layers import Star


def display_labels(star: Star, labels: DataFrame) -> DataFrame:
    """kind (type or place), value and label for every type and place in use."""
    keyed = labels.select(normalised_label_key("type_key").alias("k"), "label").where(F.col("k").isNotNull())
    keyed = first_per_key(keyed, ["k"])
    types = star.dim_offense.select(F.col("primary_type").alias("value")).where(F.col("value").isNotNull()).distinct()
    typed = types.join(keyed, normalised_label_key("value") == F.col("k"), "left").select(
        F.lit("type").alias("kind"), "value", F.coalesce("label", title_case("value")).alias("label"))
    places = star.dim_location.select(F.col("location_description").alias("value")) \
        .where(F.col("value").isNotNull()).distinct()
    placed = places.select(F.lit("place").alias("kind"), "value", title_case("value").alias("label"))
    return typed.unionByName(placed).orderBy("kind", "value")
