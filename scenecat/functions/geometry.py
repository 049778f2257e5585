"""Planar geometry as Spark expressions. Areas are in square degrees; no antimeridian wrapping.

Geometries have two representations:

* *polygons*: GeoJSON MultiPolygon nesting (polygon, ring, vertex, coordinate).
* *edges*: the non-vertical edges ``(x0, y0, x1, y1, sign)`` with ``x0 < x1``, where ``sign`` is +1
  if the interior is below the edge and -1 if above. A geometry is the signed sum of the trapezoids
  under its edges, so concave polygons, holes and multipolygons need no special cases.

The formulas are SQL templates, so the functions built on them take column names.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, flatten

from scenecat.functions.evaluation import let
from scenecat.functions.json import parse_object_sql

# Column names for a catalog row's bounding box and for a search window.
BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
WINDOW_COLUMNS = ("west", "south", "east", "north")

# Areas below this threshold are treated as zero.
MIN_AREA = 1e-9

# Candidate insets for a geometry's inner box, as a fraction of its bounding box on each side.
_INNER_BOX_MARGINS = (0.05, 0.15, 0.3)

EDGES_TYPE = (
    "array<struct<x0: double, y0: double, x1: double, y1: double, sign: double>>"
)

# Nesting depth of the coordinates array for each GeoJSON type.
NESTING_DEPTHS = dict(
    MultiPolygon=4, Polygon=3, MultiLineString=3, LineString=2, MultiPoint=2, Point=1
)
POLYGON_TYPES = ("MultiPolygon", "Polygon")


def _map_coordinates_sql(
    geojson: str, geom_types: Sequence[str], func: Callable[[str, int], str]
) -> str:
    """Build SQL that applies ``func(coordinates, depth)`` to ``geom_types``; other types give null."""

    def parse_as_type(geom_type: str) -> str:
        depth = NESTING_DEPTHS[geom_type]
        parsed = parse_object_sql(
            geojson,
            f"type: string, coordinates: {'array<' * depth}double{'>' * depth}",
            lambda doc: f"if({doc}.type = '{geom_type}', {func(f'{doc}.coordinates', depth)}, NULL)",
        )
        return f"if(contains({geojson}, '{geom_type}'), {parsed}, NULL)"

    return f"coalesce({', '.join(map(parse_as_type, geom_types))})"


def _points_valid_sql(points: str) -> str:
    """Build SQL that checks that ``points`` is non-empty and every x and y is finite.

    Multiplying by zero gives 0 only for finite values; missing or infinite ones give null or NaN.
    """
    is_finite = "(get(point, 0) + get(point, 1)) * 0 = 0"
    return f"size({points}) > 0 AND forall({points}, point -> {is_finite})"


def _bbox_struct_sql(points: str, *fields: str) -> str:
    """Build SQL for a struct of ``fields`` and the ``BBOX_COLUMNS`` of an array of points."""
    xs, ys = (f"transform({points}, point -> point[{axis}])" for axis in (0, 1))
    bbox_fields = """array_min(xs) AS xmin, array_min(ys) AS ymin,
        array_max(xs) AS xmax, array_max(ys) AS ymax"""
    return let("xs", xs, let("ys", ys, f"struct({', '.join([*fields, bbox_fields])})"))


def _nest_calls_sql(function: str, times: int, argument: str) -> str:
    return f"{function}(" * times + argument + ")" * times


def _parse_polygons_sql(geojson: str, geom_types: Sequence[str] = POLYGON_TYPES) -> str:
    parsed = _map_coordinates_sql(
        geojson,
        geom_types,
        lambda coords, depth: _nest_calls_sql("array", 4 - depth, coords),
    )
    return let(
        "parsed",
        parsed,
        f"if({_points_valid_sql('flatten(flatten(parsed))')}, parsed, NULL)",
    )


def parse_polygons(geojson: str) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon into polygons; null if invalid or empty."""
    return expr(_parse_polygons_sql(geojson))


def parse_geometry(geojson: str) -> Column:
    """Like ``parse_polygons``, but also accept points and lines, nested to the same depth."""
    return expr(_parse_polygons_sql(geojson, list(NESTING_DEPTHS)))


def vertices(polygons: str) -> Column:
    """Return all vertices of a geometry, including the closing vertex of each ring."""
    return flatten(flatten(polygons))


def _geojson_bbox_struct_sql(geojson: str, fields: str) -> str:
    """Build SQL for a struct of ``fields`` and ``BBOX_COLUMNS``, with the polygons as ``outline``."""
    return let(
        "outline",
        _parse_polygons_sql(geojson),
        _bbox_struct_sql("flatten(flatten(outline))", fields),
    )


def parse_bbox_columns(geojson: str) -> Column:
    """Parse GeoJSON into just the ``BBOX_COLUMNS``, for use in ``select``; null if invalid."""

    def bbox_sql(coords: str, depth: int) -> str:
        points = _nest_calls_sql("flatten", depth - 2, coords)
        return let(
            "points",
            points,
            f"if({_points_valid_sql('points')}, {_bbox_struct_sql('points')}, NULL)",
        )

    return expr(
        f"inline(array({_map_coordinates_sql(geojson, POLYGON_TYPES, bbox_sql)}))"
    )


def parse_shape_columns(geojson: str) -> Column:
    """Parse GeoJSON once into ``polygons`` and ``BBOX_COLUMNS`` for ``select``; null if invalid."""
    return expr(
        f"inline(array({_geojson_bbox_struct_sql(geojson, 'outline AS polygons')}))"
    )


def measure_geometry(geojson: str) -> Column:
    """Parse GeoJSON once into a struct of ``area``, ``edges`` and bounds, each null if invalid."""
    fields = f"{_area_sql('outline')} AS area, {_edges_sql('outline')} AS edges"
    return expr(_geojson_bbox_struct_sql(geojson, fields))


def geojson_area(geojson: str) -> Column:
    """Compute the ``area`` of a GeoJSON string; null if invalid."""
    return area(_parse_polygons_sql(geojson))


def has_bbox(bbox: Sequence[str] = BBOX_COLUMNS) -> Column:
    """Check that all bounding box columns are non-null."""
    return expr(" AND ".join(f"{bound} IS NOT NULL" for bound in bbox))


def bbox_aggregates(bbox: Sequence[str] = BBOX_COLUMNS) -> list[Column]:
    """Return aggregates for a group's overall bounding box, aliased as ``BBOX_COLUMNS``."""
    agg_funcs = (F.min, F.min, F.max, F.max)
    return [
        agg(bound).alias(name)
        for agg, bound, name in zip(agg_funcs, bbox, BBOX_COLUMNS)
    ]


def bbox_to_wkt(bbox: Sequence[str] = BBOX_COLUMNS) -> Column:
    """Format a bounding box as a WKT polygon; null if any bound is null."""
    west, south, east, north = bbox
    corners = (
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    )
    ring = ", ', ', ".join(f"string({x}), ' ', string({y})" for x, y in corners)
    return expr(f"concat('POLYGON ((', {ring}, '))')")


def _array_sum_sql(array: str, element: str, term: str) -> str:
    return f"aggregate({array}, 0D, (total, {element}) -> total + {term})"


# The segments of ``ring``, each from (ax, ay) to (bx, by).
_RING_SEGMENTS = """transform(ring, (point, i) -> named_struct(
    'ax', point[0], 'ay', point[1],
    'bx', ring[(i + 1) % size(ring)][0], 'by', ring[(i + 1) % size(ring)][1]))"""

# The signed area of ``ring``, positive if clockwise. Y values are relative to the first vertex to
# preserve precision for small geometries far from the equator.
_RING_AREA = _array_sum_sql(
    _RING_SEGMENTS,
    "s",
    "(s.bx - s.ax) * ((s.ay - ring[0][1]) + (s.by - ring[0][1])) / 2",
)


def _area_sql(polygons: str) -> str:
    ring_areas = f"""flatten(transform({polygons}, rings ->
        transform(rings, (ring, ring_no) -> abs({_RING_AREA}) * if(ring_no = 0, 1, -1))))"""
    return _array_sum_sql(ring_areas, "ring_area", "ring_area")


def area(polygons: str) -> Column:
    """Compute the total area of all polygons minus their holes, regardless of winding order."""
    return expr(_area_sql(polygons))


def _edges_sql(polygons: str) -> str:
    return f"""flatten(flatten(transform({polygons}, rings -> transform(rings, (ring, ring_no) ->
        transform(array(signum({_RING_AREA}) * if(ring_no = 0, 1, -1)), turn ->
            transform(filter({_RING_SEGMENTS}, s -> s.ax != s.bx), s -> if(s.ax < s.bx,
                struct(s.ax AS x0, s.ay AS y0, s.bx AS x1, s.by AS y1, turn AS sign),
                struct(s.bx AS x0, s.by AS y0, s.ax AS x1, s.ay AS y1, -turn AS sign)))
        )[0]))))"""


def edges(polygons: str) -> Column:
    """Return the signed edges of a geometry."""
    return expr(_edges_sql(polygons))


def bbox_edges(bbox: Sequence[str] = WINDOW_COLUMNS) -> Column:
    """Return the signed edges of a bounding box."""
    west, south, east, north = bbox
    return expr(
        f"""array(
        struct({west} AS x0, {north} AS y0, {east} AS x1, {north} AS y1, 1D AS sign),
        struct({west} AS x0, {south} AS y0, {east} AS x1, {south} AS y1, -1D AS sign))"""
    )


def _intersection_term_sql(e: str, f: str) -> str:
    """Build SQL for the contribution of edges ``e`` and ``f`` to the intersection area.

    That area is the signed sum, over all pairs of edges, of the integral of min(e, f). With
    min(e, f) = (e + f - |e - f|) / 2 the e + f terms cancel over closed rings, which leaves
    minus half the area between the two edges.
    """
    left = f"greatest({e}.x0, {f}.x0)"
    right = f"least({e}.x1, {f}.x1)"

    def interpolate_y(edge: str, x: str) -> str:
        return f"({edge}.y0 + ({edge}.y1 - {edge}.y0) * ({x} - {edge}.x0) / ({edge}.x1 - {edge}.x0))"

    left_gap, right_gap = (
        f"{interpolate_y(e, x)} - {interpolate_y(f, x)}" for x in (left, right)
    )
    crossing_term = "(pow(gap.a, 2) + pow(gap.b, 2)) / abs(gap.a - gap.b)"
    twice_mean_gap = f"if(gap.a * gap.b >= 0, abs(gap.a + gap.b), {crossing_term})"
    area_between = f"({right} - {left}) * {let('gap', f'struct({left_gap} AS a, {right_gap} AS b)', twice_mean_gap)} / 2"
    return f"if({left} < {right}, -{e}.sign * {f}.sign * {area_between} / 2, 0D)"


def intersection_term(edge: str, other_edge: str) -> Column:
    """Compute the term whose sum over all edge pairs is the intersection area of two geometries."""
    return expr(_intersection_term_sql(edge, other_edge))


def intersection_area_sql(shape_edges: str, other_edges: str) -> str:
    """Build SQL for ``intersection_area``, for use inside a lambda.

    Only edges that overlap in x contribute, so this uses a sweep line: the edges of both geometries
    are sorted by left endpoint, and each is compared only with the active set (``open``). The cost
    is the sort plus the edge count times the maximum number of edges crossing a vertical line.
    """
    fields = ", ".join(
        f"edge.{name} AS {name}" for name in ("x0", "y0", "x1", "y1", "sign")
    )
    tagged_edges = (
        f"transform({edge_array}, edge -> struct({fields}, {owner_id} AS owner))"
        for owner_id, edge_array in enumerate((shape_edges, other_edges))
    )
    area_delta = _array_sum_sql(
        "sweep.open",
        "f",
        f"if(e.owner = f.owner, 0D, {_intersection_term_sql('e', 'f')})",
    )
    total_area = f"""aggregate(merged, struct(0D AS area, slice(merged, 1, 0) AS open), (sweep, e) ->
        struct(sweep.area + {area_delta} AS area,
               concat(filter(sweep.open, f -> f.x1 > e.x0), array(e)) AS open)).area"""
    return let("merged", f"sort_array(concat({', '.join(tagged_edges)}))", total_area)


def intersection_area(shape_edges: str, other_edges: str) -> Column:
    """Compute the intersection area of two geometries given as edges."""
    return expr(intersection_area_sql(shape_edges, other_edges))


def _segment_predicates_sql(bbox: Sequence[str]) -> tuple[str, str]:
    """Build SQL predicates for whether segment ``s`` intersects the box and crosses a corner's ray.

    A polygon intersects the box if any segment does. Otherwise the box is entirely inside or
    outside; it is inside if an odd number of segments cross the ray cast east from its SW corner.
    """
    west, south, east, north = bbox
    cross_products = ", ".join(
        f"(s.bx - s.ax) * ({y} - s.ay) - (s.by - s.ay) * ({x} - s.ax)"
        for x in (west, east)
        for y in (south, north)
    )
    intersects_box = f"""(s.ax <= {east} OR s.bx <= {east}) AND (s.ax >= {west} OR s.bx >= {west})
        AND (s.ay <= {north} OR s.by <= {north}) AND (s.ay >= {south} OR s.by >= {south})
        AND least({cross_products}) <= 0 AND greatest({cross_products}) >= 0"""
    crosses_ray = f"""if((s.ay > {south}) = (s.by > {south}), false,
        {west} < s.ax + (s.bx - s.ax) * ({south} - s.ay) / (s.by - s.ay))"""
    return intersects_box, crosses_ray


def intersects_bbox(polygons: str, bbox: Sequence[str] = WINDOW_COLUMNS) -> Column:
    """Check whether a geometry intersects a box. Touching counts; a box inside a hole does not."""
    return expr(segments_intersect_bbox_sql(ring_segments_sql(polygons), bbox))


def segments_intersect_bbox_sql(
    ring_segments: str, bbox: Sequence[str] = WINDOW_COLUMNS
) -> str:
    """Build SQL for ``intersects_bbox`` from precomputed ``ring_segments_sql`` output."""
    intersects_box, crosses_ray = _segment_predicates_sql(bbox)
    return f"""exists({ring_segments}, sides ->
        size(filter(sides, s -> {crosses_ray})) % 2 = 1 OR exists(sides, s -> {intersects_box}))"""


def inner_box_sql(ring_segments: str) -> str:
    """Build SQL for a box fully contained in a geometry. The row must have ``BBOX_COLUMNS``.

    Tries progressively smaller centered boxes and returns the first that fits, or null.
    """
    inset_bounds = ", ".join(
        f"{bound} + margin * ({opposite} - {bound}) AS {bound}"
        for bound, opposite in zip(BBOX_COLUMNS, (*BBOX_COLUMNS[2:], *BBOX_COLUMNS[:2]))
    )
    intersects_box, crosses_ray = _segment_predicates_sql(
        [f"core.{bound}" for bound in BBOX_COLUMNS]
    )
    is_contained = f"""exists({ring_segments}, sides -> NOT exists(sides, s -> {intersects_box})
        AND size(filter(sides, s -> {crosses_ray})) % 2 = 1)"""
    null_bbox = f"cast(NULL AS struct<{', '.join(f'{bound}: double' for bound in BBOX_COLUMNS)}>)"
    return f"""aggregate(transform(array{_INNER_BOX_MARGINS}, margin -> struct({inset_bounds})), {null_bbox},
        (found, core) -> coalesce(found, if({is_contained}, core, NULL)))"""


def ring_segments_sql(polygons: str) -> str:
    """Build SQL for the segments of all rings of a geometry, grouped by polygon."""
    return f"transform({polygons}, rings -> flatten(transform(rings, ring -> {_RING_SEGMENTS})))"


def contains_bbox_side_sql(outer: Sequence[str], inner: Sequence[str]) -> str:
    """Build SQL that checks whether ``outer`` contains an entire side of ``inner``.

    If it does, ``outer`` intersects any geometry whose bounding box is ``inner``.
    """
    west, south, east, north = outer
    ranges = [f"{west} AND {east}", f"{south} AND {north}"] * 2
    return f"{' + '.join(f'int({bound} BETWEEN {span})' for bound, span in zip(inner, ranges))} > 2"


def bbox_intersects(bbox: Row) -> Column:
    """Check whether a row's bounding box intersects a literal one. Supports predicate pushdown."""
    return (
        (col("xmin") <= bbox.xmax)
        & (col("ymin") <= bbox.ymax)
        & (col("xmax") >= bbox.xmin)
        & (col("ymax") >= bbox.ymin)
    )


def bbox_contains(outer: Sequence[str], inner: Sequence[str]) -> Column:
    """Check whether ``outer`` fully contains ``inner``, boundary included."""
    return expr(
        f"{outer[0]} <= {inner[0]} AND {outer[1]} <= {inner[1]} "
        f"AND {outer[2]} >= {inner[2]} AND {outer[3]} >= {inner[3]}"
    )
