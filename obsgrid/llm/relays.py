"""Tree aggregation of packed counts, so that no task receives rows from every block of a large corpus.

A block requests the totals of its keys by sending one row of packed counts per shard. With a direct shuffle,
the shard of a hot key would receive a row from every block, and there would be one row per (block, shard)
pair. Instead, a relay pre-aggregates the counts of a bounded number of blocks for a range of shards. It
forwards one request per narrower range and routes the responses back. Each level reduces the number of
senders and the width of the ranges by the same factor, the fan-out.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from obsgrid.llm import arrays
from obsgrid.llm.frames import checkpoint_and_free_shuffles
from obsgrid.session import get_default_task_count


class RequestKeys(NamedTuple):
    """The distinct keys of some requests: each entry's key index (`same`) and each key's final shard.

    `pack(order, offsets)` builds the key columns for the distinct keys in `order`, split into rows at `offsets`.
    """

    same: np.ndarray
    shards: np.ndarray
    pack: Callable[[np.ndarray, np.ndarray], dict[str, pa.Array]]


class ShuffleRoute(NamedTuple):
    """A routing plan from `senders` senders to the shards. A request's `shard` is `final_shard // span`."""

    senders: int
    fan: int
    span: int


def plan_route(n_senders: int, n_shards: int, max_fan: int) -> ShuffleRoute:
    """Plan the fewest levels in which a sender writes, and a group receives, at most about `max_fan` rows."""
    if max_fan < 2:
        raise ValueError("max_fan must be 2 or more")
    max_width, depth = max(n_senders, n_shards), 1
    while max_fan**depth < max_width:
        depth += 1
    fan_out = math.ceil(max_width ** (1 / depth))
    return ShuffleRoute(n_senders, fan_out, fan_out ** (depth - 1))


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys`, repartitioning explicitly because so few rows would not otherwise use all tasks."""
    return df.repartition(get_default_task_count(df.sparkSession), *keys).groupBy(*keys)


def total(requests: pa.Table, column: str, key_indices: np.ndarray) -> np.ndarray:
    """Sum a column of packed counts by distinct key."""
    return np.bincount(
        key_indices, arrays.unpack(requests[column].combine_chunks())[0]
    ).astype(np.int64)


def unpack_responses(responses: pa.Table, column: str) -> np.ndarray:
    """Unpack one sender's response values in request order."""
    return arrays.unpack(
        responses.select(["shard", column]).sort_by("shard")[column].combine_chunks()
    )[0]


def route_requests(
    requests: DataFrame,
    count_columns: Sequence[str],
    extract_keys: Callable[[pa.Table], RequestKeys],
    route: ShuffleRoute,
    handler: Callable[[GroupedData], DataFrame],
) -> DataFrame:
    """Return the response to each request. Both are rows of `block`, `shard` and packed columns.

    `handler` receives the requests that reach the final shards, grouped by shard, and returns a value per entry.
    """
    if route.span == 1:
        return handler(repartition_and_group(requests, "shard"))
    next_route = ShuffleRoute(
        -(-route.senders // route.fan), route.fan, route.span // route.fan
    )

    def merge_requests(rows: pa.Table) -> tuple[pa.Table, RequestKeys, np.ndarray]:
        # Sort so that the request and response passes assign the same key indices.
        keys = extract_keys(rows := rows.sort_by("block"))
        return rows, keys, np.argsort(keys.shards, kind="stable")

    def forward_requests(rows: pa.Table) -> pa.Table:
        rows, keys, order = merge_requests(rows)
        offsets = arrays.runs(shards := keys.shards[order] // next_route.span)
        sums = {
            name: arrays.pack(total(rows, name, keys.same)[order], offsets)
            for name in count_columns
        }
        routing_columns = {
            "block": pa.repeat(rows["relay"][0], len(offsets) - 1),
            "shard": shards[offsets[:-1]],
        }
        return pa.table(routing_columns | sums | keys.pack(order, offsets))

    def scatter_responses(rows: pa.Table, relay_responses: pa.Table) -> pa.Table:
        rows, keys, order = merge_requests(rows)
        positions = np.argsort(order)[keys.same]
        offsets = arrays.unpack(rows[count_columns[0]].combine_chunks())[1]
        values = {
            name: arrays.pack(
                unpack_responses(relay_responses, name)[positions], offsets
            )
            for name in value_columns
        }
        return pa.table({"block": rows["block"], "shard": rows["shard"], **values})

    relay_id = pmod(xxhash64("block"), lit(next_route.senders))
    grouped_requests = repartition_and_group(
        requests.withColumn("relay", relay_id), "relay", "shard"
    )
    responses = route_requests(
        grouped_requests.applyInArrow(forward_requests, requests.schema),
        count_columns,
        extract_keys,
        next_route,
        handler,
    )
    value_columns = responses.drop("block", "shard").columns
    grouped_responses = repartition_and_group(
        responses.withColumn("range", expr(f"shard div {route.fan}")), "block", "range"
    )
    return checkpoint_and_free_shuffles(
        grouped_requests.cogroup(grouped_responses).applyInArrow(
            scatter_responses, responses.schema
        )
    )
