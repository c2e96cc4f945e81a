"""SQL expression builders for a global 3D spatial grid of cubic cells.

Points use Cartesian coordinates (x, y, z in km from the Earth's centre). Euclidean distance increases
monotonically with great-circle distance, and the poles and antimeridian need no special handling.
A *box* is a bounding box: a struct of the minimum and maximum coordinates of a set of points.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from rollbook.functions.points import EARTH_RADIUS_KM

AXES = ("x", "y", "z")
# Each refinement level splits a cell into 2 ** REFINE_BITS parts per axis.
REFINE_BITS = 2
REFINEMENT = 2**REFINE_BITS
# 0.1 mm: well above floating-point error and well below the accuracy of any map coordinate.
TOLERANCE_KM = 1e-7

BOUNDING_BOX = (
    "struct("
    + ", ".join(f"min({a}) AS low_{a}, max({a}) AS high_{a}" for a in AXES)
    + ")"
)


def with_cartesian_coords(points: DataFrame) -> DataFrame:
    """Add x, y and z columns computed from `lon` and `lat`."""
    return points.selectExpr(
        "*",
        f"{EARTH_RADIUS_KM} * cos(radians(lat)) * cos(radians(lon)) AS x",
        f"{EARTH_RADIUS_KM} * cos(radians(lat)) * sin(radians(lon)) AS y",
        f"{EARTH_RADIUS_KM} * sin(radians(lat)) AS z",
    )


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to the equivalent chord length, in km."""
    if not distance_km > 0:
        raise ValueError("The distance must be positive")
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def _index(coordinate: str, cell_size: str) -> str:
    # Offset the coordinates to be positive so that a single large enough cell covers the whole globe.
    return f"floor(({coordinate} + {EARTH_RADIUS_KM + 1}) / {cell_size})"


def cell(cell_size: str) -> str:
    """Return SQL for the cell with edge length `cell_size` that contains the row's point."""
    return "struct(" + ", ".join(f"{_index(a, cell_size)} AS {a}" for a in AXES) + ")"


def parent_cell(child: str) -> str:
    """Return SQL for the cell that contains `child` at the next coarser level."""
    return (
        "struct("
        + ", ".join(f"shiftright({child}.{a}, {REFINE_BITS}) AS {a}" for a in AXES)
        + ")"
    )


def with_cells_in_radius(
    df: DataFrame, radius: str, cell_size: str, cell_col: str, box: str | None = None
) -> DataFrame:
    """Explode each row into one row per cell that may contain a point within `radius` of its point or its `box`."""
    columns = df.columns
    for axis in AXES:
        low, high = _axis_bounds(box, axis)
        indexes = f"sequence({_index(f'{low} - {radius}', cell_size)}, {_index(f'{high} + {radius}', cell_size)})"
        df = df.selectExpr("*", f"explode({indexes}) AS _{axis}")
    return df.selectExpr(*columns, f"struct(_x AS x, _y AS y, _z AS z) AS {cell_col}")


def min_box_distance(box: str, other_box: str | None = None) -> str:
    """Return SQL for the minimum distance from `box` to the row's point, or to `other_box` if given."""
    bounds = [
        (*_axis_bounds(box, axis), *_axis_bounds(other_box, axis)) for axis in AXES
    ]
    return _euclidean_norm(
        [
            f"greatest({lo_a} - {hi_b}, {lo_b} - {hi_a}, 0)"
            for lo_a, hi_a, lo_b, hi_b in bounds
        ]
    )


def span(box: str, other_box: str | None = None) -> str:
    """Return SQL for the maximum distance from any point in `box` to the row's point, or to any in `other_box`."""
    bounds = [
        (*_axis_bounds(box, axis), *_axis_bounds(other_box, axis)) for axis in AXES
    ]
    return _euclidean_norm(
        [
            f"greatest({hi_a} - {lo_b}, {hi_b} - {lo_a})"
            for lo_a, hi_a, lo_b, hi_b in bounds
        ]
    )


def distance(point: str) -> str:
    """Return SQL for the Euclidean distance between an (x, y, z) struct and the row's point."""
    return _euclidean_norm([f"({point}.{axis} - {axis})" for axis in AXES])


def _axis_bounds(box: str | None, axis: str) -> tuple[str, str]:
    return (f"{box}.low_{axis}", f"{box}.high_{axis}") if box else (axis, axis)


def _euclidean_norm(components: list[str]) -> str:
    return (
        "sqrt("
        + " + ".join(f"{component} * {component}" for component in components)
        + ")"
    )
