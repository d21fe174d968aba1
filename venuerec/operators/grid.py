"""A global grid of nearly square cells that provides an equi-join key for distance joins.

Rows are latitude bands of equal height. Each band has as many columns as fit its circumference, so cells
keep their size towards the poles. Column indices wrap around at the antimeridian.
"""

import math

from pyspark.sql import DataFrame

from venuerec.functions.geo import Point, km_to_degrees, sql_double

# About ten centimetres; keeps column indices within 32 bits.
MIN_CELL_DEGREES = 1e-6


class Grid:
    """Spatial grid for searches within `radius_km`, with `cells_per_radius` cells spanning one radius."""

    def __init__(self, radius_km: float, cells_per_radius: int = 1):
        if not radius_km > 0:
            raise ValueError("the radius must be positive")
        # Pad the radius slightly so that floating-point error never drops a cell.
        self._reach = min(km_to_degrees(radius_km) * (1 + 1e-6) + 1e-9, 180.0)
        self._height = sql_double(max(self._reach / cells_per_radius, MIN_CELL_DEGREES))

    def locate(self, df: DataFrame, point: Point) -> DataFrame:
        """Add the `cell` that contains the point."""
        with_grid_row = df.selectExpr("*", f"{self._row(point[0])} AS _row")
        return self._with_columns(with_grid_row).selectExpr(
            *df.columns, self._cell(self._column(point[1]))
        )

    def cover(self, df: DataFrame, centre: Point) -> DataFrame:
        """Explode each row into one row per `cell` that intersects the circle around its centre."""
        latitude, longitude = centre
        radius_degrees = sql_double(self._reach)
        min_row = self._row(f"greatest({latitude} - {radius_degrees}, -90D)")
        max_row = self._row(f"least({latitude} + {radius_degrees}, 90D)")
        west = self._column(f"{longitude} - _width")
        east = self._column(f"{longitude} + _width")
        return (
            self._with_columns(
                df.selectExpr("*", f"explode(sequence({min_row}, {max_row})) AS _row")
            )
            .selectExpr("*", f"{self._half_width(latitude)} AS _width")
            .selectExpr(
                "*",
                f"explode(sequence({west}, least({east}, {west} + _columns - 1))) AS _column",
            )
            .selectExpr(*df.columns, self._cell("_column"))
        )

    def _half_width(self, latitude: str) -> str:
        """Return SQL for the circle's maximum half-width within `_row`, in degrees of longitude."""
        angle = math.radians(self._reach)
        if angle >= math.pi / 2:
            return "180D"
        sin_widest_lat = f"sin(radians({latitude})) / {sql_double(math.cos(angle))}"
        widest_lat = f"degrees(asin(least(greatest({sin_widest_lat}, -1D), 1D)))"
        clamped_lat = f"least(greatest({widest_lat}, _row * {self._height} - 90), (_row + 1) * {self._height} - 90)"
        lon_term = f"{sql_double(math.sin(angle / 2) ** 2)} - pow(sin(radians({clamped_lat} - {latitude}) / 2), 2)"
        lon_haversine = f"({lon_term}) / abs(cos(radians({latitude})) * cos(radians({clamped_lat})))"
        return f"degrees(2 * asin(sqrt(least(greatest({lon_haversine}, 0D), 1D))))"

    def _row(self, latitude: str) -> str:
        return f"floor(({latitude} + 90) / {self._height})"

    def _with_columns(self, df: DataFrame) -> DataFrame:
        circumference = f"360 * cos(radians((_row + 0.5D) * {self._height} - 90))"
        return df.selectExpr(
            "*", f"greatest(floor({circumference} / {self._height}), 1) AS _columns"
        )

    @staticmethod
    def _column(longitude: str) -> str:
        return f"floor(({longitude} + 180) / 360 * _columns)"

    @staticmethod
    def _cell(column: str) -> str:
        return f"shiftleft(_row, 32) + pmod({column}, _columns) AS cell"
