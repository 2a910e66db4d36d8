"""Change detection and upserts for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from obsforge.functions.text import first_matching_name


def changed_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the source rows whose key is new or whose `value_cols` differ from the target."""
    # Struct equality is null-safe, unlike equality on plain join keys.
    old, new = (
        df.withColumn("_values", struct(*value_cols)) for df in (target_df, source_df)
    )
    return new.join(old, [*keys, "_values"], "left_anti").drop("_values")


def merge_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Upsert `source_df` into `target_df` and set `change_kind`. Both must have unique keys.

    Source `value_cols` overwrite the target's, even with nulls. Other target columns are preserved
    and are null for inserted rows. No rows are deleted.
    """
    target_df = target_df.drop("change_kind")
    joined_df = target_df.withColumn("_old", struct(*value_cols)).join(
        source_df.select(*keys, struct(*value_cols).alias("_new")), list(keys), "full"
    )
    old, new = col("_old"), col("_new")
    kind = first_matching_name(
        {"INSERTED": old.isNull(), "UPDATED": new != old}, "UNCHANGED"
    )
    merged = coalesce(new, old)
    return joined_df.select(
        *(
            merged[name].alias(name) if name in value_cols else name
            for name in target_df.columns
        ),
        kind.alias("change_kind"),
    )
