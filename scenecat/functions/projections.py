"""Inverse map projections as chains of Spark SQL expressions.

A chain maps column names to expressions, each of which may reference earlier columns. Its inputs
are ``de`` and ``dn``, the metres east and north of the false origin. Its outputs are ``dlam``, the
longitude from the central meridian, and ``phi``, the latitude. Angles are in radians.

The parameters are columns too: semi-major axis ``a``, eccentricity ``e``, third flattening ``n``,
scale factor ``k0``, latitude of origin ``phi0`` and standard parallels ``phi1`` and ``phi2``.

Formulas: Snyder, *Map Projections: A Working Manual* (1987); Karney, *Transverse Mercator with an
accuracy of a few nanometers* (2011); IOGP Guidance Note 7-2.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

ExprChain = dict[str, str]

# Krueger series for converting between latitudes. Row j holds the coefficient of sin(2jx) as a
# polynomial in the third flattening, with powers 1 to 4.
_CONFORMAL_TO_RECTIFYING = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_RECTIFYING_TO_CONFORMAL = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360),
    (0, 1 / 48, 1 / 15, -437 / 1440),
    (0, 0, 17 / 480, -37 / 840),
    (0, 0, 0, 4397 / 161280),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)
_AUTHALIC_TO_GEODETIC = (
    (4 / 3, 4 / 45, -16 / 35, -2582 / 14175),
    (0, 46 / 45, 152 / 945, -11966 / 14175),
    (0, 0, 3044 / 2835, 3802 / 14175),
    (0, 0, 0, 6059 / 4725),
)

# The WGS84 ellipsoid: semi-major axis in metres, and inverse flattening.
WGS84_AXIS = 6378137.0
WGS84_INVERSE_FLATTENING = 298.257223563
_WGS84_N = 1 / (2 * WGS84_INVERSE_FLATTENING - 1)


def _series_sql(
    coefficients: Sequence[Sequence[float]], term_template: str, n: float | None = None
) -> str:
    """Build SQL for a series in the column ``n``, precomputing coefficients if ``n`` is given."""

    def coefficient_sql(row: Sequence[float]) -> str:
        if n is None:
            return " + ".join(
                f"{c}D * pow(n, {power})" for power, c in enumerate(row, 1) if c
            )
        return f"{sum(c * n**power for power, c in enumerate(row, 1))}D"

    terms = (
        f"({coefficient_sql(row)}) * {term_template.format(k=2 * j)}"
        for j, row in enumerate(coefficients, 1)
    )
    return f"({' + '.join(terms)})"


def _transverse_mercator_inverse(n: float | None = None) -> ExprChain:
    """Build the inverse transverse Mercator from normalized northing ``xi`` and easting ``eta``."""
    return {
        "xi1": f"xi - {_series_sql(_RECTIFYING_TO_CONFORMAL, 'sin({k} * xi) * cosh({k} * eta)', n)}",
        "eta1": f"eta - {_series_sql(_RECTIFYING_TO_CONFORMAL, 'cos({k} * xi) * sinh({k} * eta)', n)}",
        "chi": "asin(sin(xi1) / cosh(eta1))",
        "dlam": "atan2(sinh(eta1), cos(xi1))",
        "phi": f"chi + {_series_sql(_CONFORMAL_TO_GEODETIC, 'sin({k} * chi)', n)}",
    }


def _isometric_latitude_sql(latitude: str) -> str:
    return f"(asinh(tan({latitude})) - e * atanh(e * sin({latitude})))"


def _parallel_radius_sql(latitude: str) -> str:
    """Build SQL for the radius of a parallel, in units of ``a``."""
    return f"(cos({latitude}) / sqrt(1 - pow(e * sin({latitude}), 2)))"


def _zone_area_sql(latitude: str) -> str:
    """Build SQL for the area between the equator and a parallel, in units of ``pi * a**2``."""
    sin_lat = f"sin({latitude})"
    return f"""((1 - e * e) * ({sin_lat} / (1 - pow(e * {sin_lat}, 2))
        + if(e = 0, {sin_lat}, atanh(e * {sin_lat}) / e)))"""


# Eccentricity and third flattening from the flattening ``f``.
ELLIPSOID: ExprChain = {"e": "sqrt(f * (2 - f))", "n": "f / (2 - f)"}

_PHI_FROM_CHI: ExprChain = {
    "phi": f"chi + {_series_sql(_CONFORMAL_TO_GEODETIC, 'sin({k} * chi)')}"
}
_PHI_FROM_BETA: ExprChain = {
    "phi": f"beta + {_series_sql(_AUTHALIC_TO_GEODETIC, 'sin({k} * beta)')}"
}

# The rectifying latitude ``xi`` at distance ``dn`` along the central meridian.
_MERIDIAN_ARC: ExprChain = {
    "radius": "k0 * a / (1 + n) * (1 + pow(n, 2) / 4 + pow(n, 4) / 64)",
    "chi0": f"atan(sinh({_isometric_latitude_sql('phi0')}))",
    "xi": f"dn / radius + (chi0 + {_series_sql(_CONFORMAL_TO_RECTIFYING, 'sin({k} * chi0)')})",
}

# The Gauss conformal sphere at the origin, and its inverse from ``sphere_lon`` and ``sphere_sin``.
_TO_SPHERE: ExprChain = {
    "radius": "k0 * a * sqrt(1 - e * e) / (1 - pow(e * sin(phi0), 2))",
    "stretch": "sqrt(1 + e * e * pow(cos(phi0), 4) / (1 - e * e))",
    "b0": "asin(sin(phi0) / stretch)",
}
_FROM_SPHERE: ExprChain = {
    "dlam": "sphere_lon / stretch",
    "chi": f"atan(sinh({_isometric_latitude_sql('phi0')} + (atanh(sphere_sin) - asinh(tan(b0))) / stretch))",
    **_PHI_FROM_CHI,
}

_CONIC_INVERSE: ExprChain = {
    "rho": "signum(cone) * hypot(de, rho0 - dn)",
    "dlam": "try_divide(atan2(signum(cone) * de, signum(cone) * (rho0 - dn)), cone)",
}

GEOGRAPHIC: ExprChain = {"dlam": "de", "phi": "dn"}

TRANSVERSE_MERCATOR: ExprChain = {
    **_MERIDIAN_ARC,
    "eta": "de / radius",
    **_transverse_mercator_inverse(),
}

# Transverse Mercator specialized for the UTM zones on WGS84, which need no parameter columns.
_UTM_RADIUS = (
    0.9996 * WGS84_AXIS / (1 + _WGS84_N) * (1 + _WGS84_N**2 / 4 + _WGS84_N**4 / 64)
)
WGS84_UTM: ExprChain = {
    "xi": f"dn / {_UTM_RADIUS}D",
    "eta": f"de / {_UTM_RADIUS}D",
    **_transverse_mercator_inverse(_WGS84_N),
}

WEB_MERCATOR: ExprChain = {"dlam": "de / a", "phi": "atan(sinh(dn / a))"}

MERCATOR: ExprChain = {
    "radius": f"k0 * a * {_parallel_radius_sql('phi1')}",
    "dlam": "de / radius",
    "chi": "atan(sinh(dn / radius))",
    **_PHI_FROM_CHI,
}

SWISS_OBLIQUE_MERCATOR: ExprChain = {
    **_TO_SPHERE,
    "u": "de / radius",
    "v": "dn / radius",
    "sphere_sin": "cos(b0) * tanh(v) + sin(b0) * cos(u) / cosh(v)",
    "sphere_lon": "atan2(sin(u), cos(b0) * cos(u) - sin(b0) * sinh(v))",
    **_FROM_SPHERE,
}

OBLIQUE_STEREOGRAPHIC: ExprChain = {
    **_TO_SPHERE,
    "u": "de / radius",
    "v": "dn / radius",
    "reach": "(u * u + v * v) / 4",
    "sphere_sin": "((1 - reach) * sin(b0) + v * cos(b0)) / (1 + reach)",
    "sphere_lon": "atan2(u, (1 - reach) * cos(b0) - v * sin(b0))",
    **_FROM_SPHERE,
}

POLAR_STEREOGRAPHIC: ExprChain = {
    "equator": f"k0 * a * {_parallel_radius_sql('phi1')} * exp({_isometric_latitude_sql('abs(phi1)')})",
    "dlam": "atan2(de, -signum(phi1) * dn)",
    "chi": "signum(phi1) * (pi() / 2 - 2 * atan(hypot(de, dn) / equator))",
    **_PHI_FROM_CHI,
}

LAMBERT_CONFORMAL_CONIC: ExprChain = {
    "cone": f"""if(phi1 = phi2, sin(phi1), ln({_parallel_radius_sql("phi1")} / {_parallel_radius_sql("phi2")})
        / ({_isometric_latitude_sql("phi2")} - {_isometric_latitude_sql("phi1")}))""",
    "rho1": f"try_divide(k0 * a * {_parallel_radius_sql('phi1')}, cone)",
    "rho0": f"rho1 * exp(cone * ({_isometric_latitude_sql('phi1')} - {_isometric_latitude_sql('phi0')}))",
    **_CONIC_INVERSE,
    "chi": f"atan(sinh({_isometric_latitude_sql('phi1')} - try_divide(ln(rho / rho1), cone)))",
    **_PHI_FROM_CHI,
}

ALBERS_EQUAL_AREA: ExprChain = {
    "cone": f"""if(phi1 = phi2, sin(phi1),
        (pow({_parallel_radius_sql("phi1")}, 2) - pow({_parallel_radius_sql("phi2")}, 2))
        / ({_zone_area_sql("phi2")} - {_zone_area_sql("phi1")}))""",
    "apex": f"pow({_parallel_radius_sql('phi1')}, 2) + cone * {_zone_area_sql('phi1')}",
    "rho0": f"try_divide(a * sqrt(apex - cone * {_zone_area_sql('phi0')}), cone)",
    **_CONIC_INVERSE,
    "beta": f"asin(try_divide(apex - pow(rho * cone / a, 2), cone * {_zone_area_sql('pi() / 2')}))",
    **_PHI_FROM_BETA,
}

LAMBERT_AZIMUTHAL_EQUAL_AREA: ExprChain = {
    "radius": f"a * sqrt({_zone_area_sql('pi() / 2')} / 2)",
    "b0": f"asin({_zone_area_sql('phi0')} / {_zone_area_sql('pi() / 2')})",
    "stretch": f"if(cos(phi0) < 1e-9, 1, a * {_parallel_radius_sql('phi0')} / (radius * cos(b0)))",
    "u": "de / stretch / radius",
    "v": "dn * stretch / radius",
    "arc": "2 * asin(hypot(u, v) / 2)",
    "beta": "asin(cos(arc) * sin(b0) + v * cos(arc / 2) * cos(b0))",
    "dlam": "atan2(u * cos(arc / 2), cos(arc) * cos(b0) - v * cos(arc / 2) * sin(b0))",
    **_PHI_FROM_BETA,
}

CASSINI: ExprChain = {
    **_MERIDIAN_ARC,
    "chi": f"xi - {_series_sql(_RECTIFYING_TO_CONFORMAL, 'sin({k} * xi)')}",
    "foot": _PHI_FROM_CHI["phi"],
    "u": "de * sqrt(1 - pow(e * sin(foot), 2)) / (k0 * a)",
    "v": "pow(tan(foot), 2)",
    "dlam": "(u - v * pow(u, 3) / 3 + (1 + 3 * v) * v * pow(u, 5) / 15) / cos(foot)",
    "phi": """foot - tan(foot) * (1 - pow(e * sin(foot), 2)) / (1 - e * e)
        * (pow(u, 2) / 2 - (1 + 3 * v) * pow(u, 4) / 24)""",
}

# Convert ``lam`` and ``phi`` on a local datum to ``wgs_lam`` and ``wgs_phi``: a Helmert transformation
# of geocentric coordinates, then Bowring's formula to recover geodetic coordinates. ``shift`` holds
# three translations in metres, three rotations in arc seconds and a scale in parts per million.
DATUM_SHIFT: ExprChain = {
    "normal": "a / sqrt(1 - pow(e * sin(phi), 2)) * (1 + shift[6] / 1e6)",
    "x0": "normal * cos(phi) * cos(lam)",
    "y0": "normal * cos(phi) * sin(lam)",
    "z0": "normal * (1 - e * e) * sin(phi)",
    "x1": "shift[0] + x0 + radians(shift[4] * z0 - shift[5] * y0) / 3600",
    "y1": "shift[1] + y0 + radians(shift[5] * x0 - shift[3] * z0) / 3600",
    "z1": "shift[2] + z0 + radians(shift[3] * y0 - shift[4] * x0) / 3600",
    "squash": f"1 - 1 / {WGS84_INVERSE_FLATTENING}D",
    "bulge": f"{WGS84_AXIS}D * (1 - squash * squash)",
    "reduced": "atan2(z1, squash * hypot(x1, y1))",
    "wgs_lam": "atan2(y1, x1)",
    "wgs_phi": """atan2(z1 + bulge / squash * pow(sin(reduced), 3),
        hypot(x1, y1) - bulge * pow(cos(reduced), 3))""",
}


def wrap_longitude_sql(degrees: str) -> str:
    """Build SQL to wrap a longitude to [-180, 180], unless it is within rounding error of it."""
    return f"if(abs({degrees}) > 180.000000001D, pmod({degrees} + 180, 360) - 180, {degrees})"


def apply_chain(points_df: DataFrame, chain: ExprChain) -> DataFrame:
    """Add a column for each expression in a chain."""
    return points_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in chain.items())
    )
