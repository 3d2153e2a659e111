"""The manually maintained mapping from long to short variable names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwide.functions.names import name_stem
from formwide.operators.layout import make_unique_names
from formwide.scale.small import collect_small, nested_literal, create_local_df


@dataclass(frozen=True)
class RenameMap:
    """The ``short_names`` to apply. Long names with several short names go in ``conflicts`` and are not renamed."""

    short_names: Mapping[str, str]
    conflicts: Mapping[str, list[str]]

    @classmethod
    def of(cls, df: DataFrame, strict: bool = False) -> RenameMap:
        """Build the map from trimmed ``long_name`` and ``short_name`` pairs, dropping incomplete and duplicate rows.

        With ``strict``, conflicts raise a ``ValueError``.
        """
        pairs = df.select(
            *(
                F.btrim(name, F.lit(" \r")).alias(name)
                for name in ("long_name", "short_name")
            )
        )
        valid_pairs = pairs.where(
            (F.col("long_name") != "") & (F.col("short_name") != "")
        )
        grouped = valid_pairs.groupBy("long_name").agg(
            F.sort_array(F.collect_set("short_name"))
        )
        candidates = sorted(collect_small(grouped, "renamed variables"))
        conflicts = {
            long_name: names for long_name, names in candidates if len(names) > 1
        }
        if strict and conflicts:
            raise ValueError(f"long names with several short names: {conflicts}")
        return cls(
            {long_name: names[0] for long_name, names in candidates if len(names) == 1},
            conflicts,
        )

    def apply(self, column_name: Column) -> Column:
        """Rename a stem on an exact match, without chaining renames, and preserve its option and detail suffixes."""
        stem = name_stem(column_name)
        short_name = F.try_element_at(
            nested_literal(dict(self.short_names), "map<string,string>"), stem
        )
        return F.coalesce(
            F.concat(short_name, F.substr(column_name, F.char_length(stem) + 1)),
            column_name,
        )


def rename_variables(wide_df: DataFrame, rename_map: RenameMap) -> DataFrame:
    """Rename the columns of a wide table, adding a suffix to resolve any name collisions."""
    names_df = create_local_df(
        wide_df.sparkSession, [(wide_df.columns,)], "names array<string>"
    )
    return wide_df.toDF(
        *make_unique_names(
            names_df.select(F.transform("names", rename_map.apply)).first()[0]
        )
    )
