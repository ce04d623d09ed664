"""Find symbols with correlated minute returns.

Exact pairwise correlations are computed in the tiles of :mod:`tickloom.operators.covariance`.
Each tile emits only a few rows per symbol: its top peers in that tile, or a spanning forest.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.components import connected_components
from tickloom.operators.covariance import TILE_SYMBOLS, Tile, map_tiles, minute_returns
from tickloom.operators.indicators import valid_closes
from tickloom.operators.panels import symbol_list
from tickloom.operators.ranking import top_n_per_group
from tickloom.schemas import DOUBLE, LONG, build_schema
from tickloom.session import checkpoint_dataframe

MIN_SHARED_MINUTES = 10
MIN_STDDEV = 1e-9
TIE_DECIMALS = 9

_PEER_SCHEMA = build_schema(
    list_no=LONG, peer_no=LONG, score=DOUBLE, correlation=DOUBLE, shared_minutes=LONG
)
_LINK_SCHEMA = build_schema(list_no=LONG, root=LONG, links=LONG)


def correlated_peers(
    candles: DataFrame, count: int = 3, tile_symbols: int = TILE_SYMBOLS
) -> DataFrame:
    """Return each symbol's top ``count`` peers by correlation of minute returns."""
    symbols = checkpoint_dataframe(symbol_list(valid_closes(candles)))
    returns = minute_returns(candles).join(symbols, "symbol")
    candidates = map_tiles(
        returns, symbols.count(), partial(_top_peers, count), _PEER_SCHEMA, tile_symbols
    )
    return (
        top_n_per_group(candidates, ["list_no"], [F.desc("score"), "peer_no"], count)
        .join(symbols, "list_no")
        .join(symbols.toDF("peer", "peer_no"), "peer_no")
        .select("symbol", "place", "peer", "correlation", "shared_minutes")
    )


def comovement_groups(
    candles: DataFrame, threshold: float = 0.6, tile_symbols: int = TILE_SYMBOLS
) -> DataFrame:
    """Group symbols into connected components, linking pairs with correlation >= ``threshold``."""
    symbols = checkpoint_dataframe(symbol_list(valid_closes(candles)))
    returns = minute_returns(candles).join(symbols, "symbol")
    spanning_forests = checkpoint_dataframe(
        map_tiles(
            returns,
            symbols.count(),
            partial(_tile_components, threshold),
            _LINK_SCHEMA,
            tile_symbols,
        )
    )
    roots = connected_components(spanning_forests.select("list_no", "root")).toDF(
        "list_no", "root"
    )
    degrees = spanning_forests.groupBy("list_no").agg(F.sum("links").alias("links"))
    non_root_counts = roots.groupBy("root").agg(F.count("*").alias("followers"))
    return (
        symbols.join(degrees, "list_no", "left")
        .join(roots, "list_no", "left")
        .withColumn("root", F.coalesce("root", "list_no"))
        .join(symbols.toDF("group_symbol", "root"), "root")
        .join(non_root_counts, "root", "left")
        .select(
            "symbol",
            "group_symbol",
            (F.zeroifnull("followers") + 1).alias("group_size"),
            F.zeroifnull("links").alias("links"),
        )
    )


def _correlations(tile: Tile) -> np.ndarray:
    """Return each pair's Pearson correlation, or ``-inf`` if the pair is not comparable."""
    moments = tile.moments
    is_comparable = (
        (moments.count >= MIN_SHARED_MINUTES)
        & (
            np.minimum(moments.squares_x, moments.squares_y)
            > moments.count * MIN_STDDEV**2
        )
        & (tile.rows[:, None] != tile.columns)
    )
    denominator = np.sqrt(moments.squares_x * moments.squares_y)
    return np.divide(
        moments.products,
        denominator,
        out=np.full(denominator.shape, -np.inf),
        where=is_comparable,
    )


def _top_peers(count: int, tile: Tile) -> pa.RecordBatch:
    correlations = _correlations(tile)
    views = [(tile.rows, tile.columns, correlations, tile.moments.count)]
    if not tile.is_diagonal:
        views.append((tile.columns, tile.rows, correlations.T, tile.moments.count.T))
    batches = []
    for symbol_ids, peer_ids, values, shared_minutes in views:
        scores = values.round(TIE_DECIMALS)
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        row, rank = np.nonzero(
            np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
        )
        cell = row, top_indices[row, rank]
        columns = [
            symbol_ids[row],
            peer_ids[cell[1]],
            scores[cell],
            values[cell].clip(-1, 1),
        ]
        batches.append(
            pa.record_batch(
                [*columns, shared_minutes[cell].astype(np.int64)], _PEER_SCHEMA.names
            )
        )
    return pa.concat_batches(batches)


def _tile_components(threshold: float, tile: Tile) -> pa.RecordBatch:
    """Return each linked symbol's degree and component root (lowest symbol ID) in the tile."""
    adjacency = _correlations(tile) >= threshold
    symbol_ids = tile.rows
    if not tile.is_diagonal:
        zeros = np.zeros_like(adjacency)
        adjacency = np.block([[zeros, adjacency], [adjacency.T, zeros]])
        symbol_ids = np.append(tile.rows, tile.columns)
    labels = np.arange(len(symbol_ids))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            break
        labels = min_labels[min_labels]
    degrees = adjacency.sum(axis=1)
    return pa.record_batch(
        [symbol_ids, symbol_ids[labels], degrees], _LINK_SCHEMA.names
    ).filter(degrees > 0)
