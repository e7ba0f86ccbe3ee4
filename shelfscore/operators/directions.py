"""Cluster vectors into cells by direction, with bounds for pruning an exact cosine search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, pandas_udf, pmod, xxhash64

from shelfscore.functions.numbers import literal_array
from shelfscore.session import checkpointed, register_module_by_value

register_module_by_value(__name__)

# Once this limit is reached, larger inputs get more tiles per cell instead of more cells.
MAX_CELLS = 4_096

_ROUNDING_TOLERANCE = 1e-6


class AngularCells(NamedTuple):
    """Each cell's unit-length centre, maximum angle to a member, and starting tile index."""

    centres: np.ndarray
    angles: np.ndarray
    tile_bounds: np.ndarray

    def tiles_in_reach(self, vector_col: str, min_similarity_col: str) -> Column:
        """Return the tiles that may contain a match with at least the minimum cosine similarity.

        A cell is pruned if the query is too far from either its bounding cone or the hyperplane
        separating it from the query's nearest cell.
        """
        centres, angles, tile_bounds = self
        tile_to_cell = np.repeat(np.arange(len(centres)), np.diff(tile_bounds))

        def find_candidate_tiles(
            vectors: pd.Series, thresholds: pd.Series
        ) -> pd.Series:
            tiles = []
            for unit_vector, threshold in zip(normalize_rows(vectors), thresholds):
                cosines = np.clip(centres @ unit_vector, -1, 1)
                distances = np.linalg.norm(centres - centres[cosines.argmax()], axis=1)
                in_cone_bound = (
                    np.arccos(cosines) - angles
                    <= np.arccos(threshold) + _ROUNDING_TOLERANCE
                )
                in_plane_bound = (
                    cosines.max() - cosines
                    <= distances * np.sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE
                )
                tiles.append(
                    np.flatnonzero((in_cone_bound & in_plane_bound)[tile_to_cell])
                )
            return pd.Series(tiles)

        return pandas_udf(find_candidate_tiles, "array<int>").asNondeterministic()(
            vector_col, min_similarity_col
        )


def tile_by_direction(
    df: DataFrame, n_rows: int, rows_per_tile: int
) -> tuple[DataFrame, AngularCells]:
    """Assign each ``word`` and ``vector`` to a ``tile`` within its nearest cell.

    Each tile has at most roughly ``rows_per_tile`` rows.
    """
    sample_df = df.orderBy(xxhash64("word")).limit(
        min(MAX_CELLS, 2 * n_rows // rows_per_tile)
    )
    centres = normalize_rows(pd.Series([row.vector for row in sample_df.collect()]))

    def find_nearest_centre(vectors: pd.Series) -> pd.DataFrame:
        cosines = (centres @ unit_vector for unit_vector in normalize_rows(vectors))
        return pd.DataFrame(
            [(scores.argmax(), scores.max()) for scores in cosines],
            columns=["cell", "cos"],
        )

    assignment = pandas_udf(find_nearest_centre, "cell int, cos double")("vector")
    assigned_df = checkpointed(
        df.withColumn("place", assignment).select("word", "vector", "place.*")
    )
    angles = np.zeros(len(centres))
    n_tiles = np.zeros(len(centres), int)
    for cell, min_cosine, size in (
        assigned_df.groupBy("cell").agg(F.min("cos"), count("*")).collect()
    ):
        angles[cell], n_tiles[cell] = np.arccos(np.clip(min_cosine, -1, 1)), -(
            -size // rows_per_tile
        )
    cells = AngularCells(centres, angles, np.concatenate([[0], n_tiles.cumsum()]))

    bounds = literal_array(cells.tile_bounds.tolist(), "array<int>")
    start = get(bounds, "cell")
    end = get(bounds, col("cell") + 1)
    tile = (start + pmod(F.hash("word"), end - start)).alias("tile")
    return assigned_df.select("word", "vector", tile), cells


def normalize_rows(vectors: pd.Series) -> np.ndarray:
    """Stack the vectors into a matrix and L2-normalize each row. Zero vectors stay zero."""
    matrix = np.stack(vectors.to_numpy())
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)
