"""Coordinate reference systems (CRS): common EPSG definitions and WKT parameter parsing."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from scenecat.functions import projections


class Datum(NamedTuple):
    """An ellipsoid, the Helmert ``shift`` to WGS84, and a regex matching the datum's WKT names."""

    ellipsoid: tuple[float, float]
    shift: tuple[float, ...]
    spellings: str


# Ellipsoids (semi-major axis, inverse flattening) and datums, from the EPSG registry. Modern
# datums are treated as WGS84, which they match to within a metre or two.
_WGS84_ELLIPSOID = (projections.WGS84_AXIS, projections.WGS84_INVERSE_FLATTENING)
_GRS80 = (6378137.0, 298.257222101)
_AIRY = (6377563.396, 299.3249646)
_BESSEL = (6377397.155, 299.1528128)
_HAYFORD = (6378388.0, 297.0)

WGS84 = Datum(_WGS84_ELLIPSOID, (0, 0, 0), "wgs.?(19)?84|world.geodetic.system.1984")
MODERN_GRS80 = Datum(
    _GRS80,
    (0, 0, 0),
    "etrs|european.terrestrial|north.american.*1983|nad.?83|gda|geocentric.datum|sirgas"
    "|nzgd.?2000|rgf.?(19)?93|reseau.geodesique.francais",
)
ED50 = Datum(_HAYFORD, (-87, -98, -121), "european.*1950")
CH1903 = Datum(_BESSEL, (674.374, 15.056, 405.346), "ch1903")
OSGB36 = Datum(
    _AIRY, (446.448, -125.157, 542.06, 0.15, 0.247, 0.842, -20.489), "osgb.?(19)?36"
)
DHDN = Datum(
    _BESSEL, (598.1, 73.7, 418.2, 0.202, 0.045, -2.455, 6.7), "hauptdreiecksnetz"
)
MONTE_MARIO = Datum(
    _HAYFORD, (-104.1, -49.1, -9.9, 0.971, -2.917, 0.714, -11.68), "monte.mario"
)
AMERSFOORT = Datum(
    _BESSEL,
    (565.417, 50.3319, 465.552, -0.398957, 0.343988, -1.8774, 4.0725),
    "amersfoort",
)
DATUMS = (WGS84, MODERN_GRS80, ED50, CH1903, OSGB36, DHDN, MONTE_MARIO, AMERSFOORT)

# Inverse projections, keyed by their OGC and ESRI WKT names.
PROJECTION_METHODS = {
    "geographic": projections.GEOGRAPHIC,
    "transverse_mercator": projections.TRANSVERSE_MERCATOR,
    "gauss_kruger": projections.TRANSVERSE_MERCATOR,
    "mercator_auxiliary_sphere": projections.WEB_MERCATOR,
    "mercator": projections.MERCATOR,
    "swiss_oblique_mercator": projections.SWISS_OBLIQUE_MERCATOR,
    "oblique_stereographic": projections.OBLIQUE_STEREOGRAPHIC,
    "double_stereographic": projections.OBLIQUE_STEREOGRAPHIC,
    "polar_stereographic": projections.POLAR_STEREOGRAPHIC,
    "stereographic_north_pole": projections.POLAR_STEREOGRAPHIC,
    "stereographic_south_pole": projections.POLAR_STEREOGRAPHIC,
    "lambert_conformal_conic": projections.LAMBERT_CONFORMAL_CONIC,
    "albers": projections.ALBERS_EQUAL_AREA,
    "albers_conic_equal_area": projections.ALBERS_EQUAL_AREA,
    "lambert_azimuthal_equal_area": projections.LAMBERT_AZIMUTHAL_EQUAL_AREA,
    "cassini": projections.CASSINI,
    "cassini_soldner": projections.CASSINI,
}

# WKT parameter names, in the order used by the definitions below.
_PROJECTION_PARAMETERS = (
    "central_meridian",
    "latitude_of_origin",
    "scale_factor",
    "false_easting",
    "false_northing",
    "standard_parallel_1",
    "standard_parallel_2",
)

# Individual CRS definitions from the EPSG registry: datum, projection and parameters.
_CRS_BY_EPSG = {
    2056: (
        CH1903,
        "swiss_oblique_mercator",
        7.43958333333,
        46.95240555556,
        1,
        2600000,
        1200000,
    ),
    2154: (
        MODERN_GRS80,
        "lambert_conformal_conic",
        3,
        46.5,
        1,
        700000,
        6600000,
        49,
        44,
    ),
    2193: (MODERN_GRS80, "transverse_mercator", 173, 0, 0.9996, 1600000, 10000000),
    3003: (MONTE_MARIO, "transverse_mercator", 9, 0, 0.9996, 1500000),
    3004: (MONTE_MARIO, "transverse_mercator", 15, 0, 0.9996, 2520000),
    3031: (WGS84, "polar_stereographic", 0, -71),
    3035: (MODERN_GRS80, "lambert_azimuthal_equal_area", 10, 52, 1, 4321000, 3210000),
    3395: (WGS84, "mercator"),
    3413: (WGS84, "polar_stereographic", -45, 70),
    3577: (MODERN_GRS80, "albers", 132, 0, 1, 0, 0, -18, -36),
    3857: (WGS84, "mercator_auxiliary_sphere"),
    4230: (ED50, "geographic"),
    4258: (MODERN_GRS80, "geographic"),
    4269: (MODERN_GRS80, "geographic"),
    4277: (OSGB36, "geographic"),
    4326: (WGS84, "geographic"),
    5070: (MODERN_GRS80, "albers", -96, 23, 1, 0, 0, 29.5, 45.5),
    21781: (
        CH1903,
        "swiss_oblique_mercator",
        7.43958333333,
        46.95240555556,
        1,
        600000,
        200000,
    ),
    27700: (OSGB36, "transverse_mercator", -2, 49, 0.9996012717, 400000, -100000),
    28992: (
        AMERSFOORT,
        "oblique_stereographic",
        5.38763889,
        52.15616056,
        0.9999079,
        155e3,
        463e3,
    ),
    32661: (WGS84, "polar_stereographic", 0, 90, 0.994, 2000000, 2000000),
    32761: (WGS84, "polar_stereographic", 0, -90, 0.994, 2000000, 2000000),
}

# UTM zone families: base EPSG code (zone 0), datum, zones and false northing.
_UTM_FAMILIES = (
    (23000, ED50, range(28, 39), 0),
    (25800, MODERN_GRS80, range(28, 39), 0),
    (26900, MODERN_GRS80, range(1, 24), 0),
    (28300, MODERN_GRS80, range(48, 59), 10000000),
    (31960, MODERN_GRS80, range(17, 26), 10000000),
    (32600, WGS84, range(1, 61), 0),
    (32700, WGS84, range(1, 61), 10000000),
)

_NUMBER_PATTERN = r"\s*([-+.\deE]+)\s*"


def builtin_definitions(spark: SparkSession) -> DataFrame:
    """Return the ``epsg`` and ``wkt`` of each CRS that is supported without a ``.prj`` file."""
    rows = ", ".join(
        f"({epsg}, '{_build_wkt(epsg, *crs)}')" for epsg, crs in _iter_builtin_crs()
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS definitions (epsg, wkt)")


def with_crs_parameters(crs_df: DataFrame) -> DataFrame:
    """Add the projection ``method`` and parameters parsed from ``wkt``, in metres and radians.

    ``a`` is null if the WKT is truncated. ``shift`` is null if the datum is unknown and the WKT has
    no ``TOWGS84``. ``method`` is null if angles are not in degrees, because WKT dialects interpret
    other angular units differently.
    """
    return crs_df.withColumns(_parse_wkt_fields()).selectExpr(
        *crs_df.columns,
        "crs_name",
        r"""CASE WHEN abs(degrees(angle_unit) - 1) > 1e-9 THEN NULL
            WHEN wkt RLIKE r'(?i)^\W*GEOGCS' THEN 'geographic'
            WHEN projection = 'mercator' AND crs_name ILIKE '%pseudo%'
                THEN 'mercator_auxiliary_sphere'
            WHEN projection = 'stereographic' AND abs(lat0) = 90 THEN 'polar_stereographic'
            WHEN projection = 'hotine_oblique_mercator_azimuth_center' AND azimuth = 90
                THEN 'swiss_oblique_mercator'
            ELSE projection END AS method""",
        "a",
        "if(inverse_f > 1, 1 / inverse_f, 0) AS f",
        *(f"{formula} AS {name}" for name, formula in projections.ELLIPSOID.items()),
        "unit",
        "radians(coalesce(lon0, 0) + coalesce(prime_meridian, 0)) AS lam0",
        "radians(coalesce(lat0, 0)) AS phi0",
        "coalesce(radians(standard_parallel_1), phi0) AS phi1",
        "coalesce(radians(standard_parallel_2), phi1) AS phi2",
        "if(scale_factor > 0, scale_factor, 1) AS k0",
        "coalesce(false_easting, 0) AS false_easting",
        "coalesce(false_northing, 0) AS false_northing",
        "slice(helmert || array_repeat(0D, 7), 1, 7) AS shift",
    )


def _parse_wkt_fields() -> dict[str, Column]:
    """Extract the fields of the ``wkt`` column in their original units; missing fields are null."""

    def extract_text(pattern: str) -> Column:
        return nullif(regexp_extract("wkt", f"(?is){pattern}", 1), lit(""))

    def extract_number(keyword: str, name: str = '[^"]*', after: str = "") -> Column:
        return extract_text(
            rf'{keyword}\[\s*"(?:{name})"\s*,{after}{_NUMBER_PATTERN}'
        ).try_cast("double")

    def positive_or_null(value: Column) -> Column:
        return when(value > 0, value)

    wkt_without_names = regexp_replace("wkt", '"[^"]*"', "")
    is_balanced = regexp_count(wkt_without_names, lit(r"\[")) == regexp_count(
        wkt_without_names, lit(r"\]")
    )
    datum = lower(extract_text(r'DATUM\[\s*"([^"]*)'))
    explicit_shift = split(extract_text(r"TOWGS84\[([^\]]*)"), ",").try_cast(
        "array<double>"
    )
    known_shifts = (
        when(datum.rlike(d.spellings), lit([*map(float, d.shift)])) for d in DATUMS
    )
    return {
        "crs_name": extract_text(r'"([^"]*)"'),
        "projection": lower(extract_text(r'PROJECTION\[\s*"([^"]*?)(?:_\dSP)?"')),
        "a": when(is_balanced, positive_or_null(extract_number("SPHEROID"))),
        "inverse_f": extract_number("SPHEROID", after="[^,]*,"),
        "unit": positive_or_null(extract_number(r"^.*\bUNIT")),
        "angle_unit": extract_number("UNIT"),
        "prime_meridian": extract_number("PRIMEM"),
        "lon0": extract_number(
            "PARAMETER", "central_meridian|longitude_of_(?:center|origin)"
        ),
        "lat0": extract_number("PARAMETER", "latitude_of_(?:center|origin)"),
        **{
            name: extract_number("PARAMETER", name)
            for name in (*_PROJECTION_PARAMETERS[2:], "azimuth")
        },
        "helmert": coalesce(explicit_shift, *known_shifts),
    }


def _iter_builtin_crs() -> Iterator[tuple[int, tuple]]:
    yield from _CRS_BY_EPSG.items()
    for base_epsg, datum, zones, northing in _UTM_FAMILIES:
        for zone in zones:
            meridian = 6 * zone - 183
            yield base_epsg + zone, (
                datum,
                "transverse_mercator",
                meridian,
                0,
                0.9996,
                500000,
                northing,
            )


def _build_wkt(epsg: int, datum: Datum, method: str, *values: float) -> str:
    axis, inverse_flattening = datum.ellipsoid
    geographic_wkt = (
        f'GEOGCS["EPSG:{epsg}",DATUM["",SPHEROID["",{axis},{inverse_flattening}],'
        f'TOWGS84{list(datum.shift)}],UNIT["degree",0.0174532925199433]]'
    )
    if method == "geographic":
        return geographic_wkt
    parameters = "".join(
        f'PARAMETER["{name}",{value}],'
        for name, value in zip(_PROJECTION_PARAMETERS, values)
    )
    return f'PROJCS["EPSG:{epsg}",{geographic_wkt},PROJECTION["{method}"],{parameters}UNIT["metre",1]]'
