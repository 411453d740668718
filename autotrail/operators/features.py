"""Long form of the list fields a record carries: badges, extras, technical features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autotrail.schema import FEATURE_ARRAYS, KEY


def explode_features(records: DataFrame, arrays: list[str] = FEATURE_ARRAYS) -> DataFrame:
    """Distinct (listingId, feature_type, feature_name) over keyed records.

    ``feature_type`` names the array holding the element; '' elements are kept
    and NULL elements skipped. The distinct is a partial aggregation, so a
    listing seen in many records is reduced map-side before the shuffle.
    """
    keyed = records.filter(F.col(KEY).isNotNull() & (F.col(KEY) != ""))
    pairs = F.array(*[F.struct(F.lit(a).alias("feature_type"), F.col(a).alias("names"))
                      for a in arrays])
    return (keyed.select(KEY, F.explode(pairs).alias("f"))
            .select(KEY, F.col("f.feature_type").alias("feature_type"),
                    F.explode("f.names").alias("feature_name"))
            .filter(F.col("feature_name").isNotNull())
            .distinct())
