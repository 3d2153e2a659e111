"""De-identification: keyed pseudonyms and detection of rare profiles that risk re-identification."""

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwide.scale.scratch import materialize_if_large
from formwide.scale.skew import lookup_join


def pseudonym(identifier: Column, secret: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a non-null identifier cast to string.

    Built-in hash functions would need the secret as a literal, which Spark prints in query plans and event logs.
    A Python UDF keeps it out of both. Apply it once per person, not once per answer.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret that is not empty")

    @F.pandas_udf("string")
    def keyed_digest(values: pd.Series) -> pd.Series:
        return values.map(
            lambda value: hmac.digest(secret, value.encode(), "sha256").hex()
        )

    return keyed_digest(identifier.cast("string"))


def flag_rare_profiles(
    people: DataFrame, key: str, profile_col: str, min_size: int, output_col: str
) -> DataFrame:
    """Flag in ``output_col`` the profiles shared by fewer than ``min_size`` people. Expects one row per ``key``."""
    rare_profiles = (
        people.groupBy(profile_col)
        .count()
        .where(F.col("count") < min_size)
        .select(profile_col, F.lit(True).alias(output_col))
    )
    return lookup_join(
        people,
        materialize_if_large(rare_profiles),
        [profile_col],
        spread_by=key,
        how="left",
    ).fillna({output_col: False})
