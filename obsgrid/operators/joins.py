"""Join helpers: null-safe joins and size-based broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, octet_length, struct, to_json

from obsgrid.session import checkpoint

MAX_BROADCAST_BYTES = 64 << 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner and left joins, including semi and anti."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " and ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialise one side of a join, and add a broadcast hint if its measured size is at most `max_bytes`.

    Spark learns the size of an aggregate only after it has started shuffling the other side too, and
    it splits the other side's skewed keys only if the aggregate is already materialised.
    """
    observation = Observation()
    size_bytes = F.sum(octet_length(to_json(struct(*df.columns)))).alias("size")
    materialised = checkpoint(df.observe(observation, size_bytes))
    return (
        broadcast(materialised)
        if (observation.get.get("size") or 0) <= max_bytes
        else materialised
    )
