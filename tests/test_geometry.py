"""Tests for parsing, areas, intersections and unions against known values and polygon clipping."""

import math
import random
from itertools import combinations, pairwise

import pytest

from scenecat.functions import geometry, outlines
from scenecat.operators import dissolve
from tests.builders import (
    multipolygon,
    polygon,
    rectangle,
    box_ring,
    sorted_rows,
    random_concave_ring,
)

TRIANGLE = polygon([[0, 0], [4, 0], [0, 4], [0, 0]])
SQUARE_WITH_HOLE = polygon(box_ring(0, 0, 4, 4), box_ring(1, 1, 3, 3))


def ring_area(points):
    return (
        abs(
            sum(
                ax * by - ay * bx
                for (ax, ay), (bx, by) in pairwise(points + points[:1])
            )
        )
        / 2
    )


def clip(points, convex_ring):
    """Clip a ring to a counter-clockwise convex ring using the Sutherland-Hodgman algorithm."""
    for (ax, ay), (bx, by) in pairwise(convex_ring):
        sides = [
            ((x, y), (bx - ax) * (y - ay) - (by - ay) * (x - ax)) for x, y in points
        ]
        points = []
        for (p, dp), (q, dq) in pairwise(sides + sides[:1]):
            if dp >= 0:
                points.append(p)
            if dp * dq < 0:
                points.append(tuple(u + (v - u) * dp / (dp - dq) for u, v in zip(p, q)))
    return points


def random_lattice_triangle(rng):
    """Return a triangle on a small integer grid, so shared vertices and edges are common."""
    while True:
        (ax, ay), (bx, by), (cx, cy) = points = [
            [rng.randint(0, 4) for _ in "xy"] for _ in "abc"
        ]
        if (bx - ax) * (cy - ay) > (by - ay) * (cx - ax):
            return [*points, points[0]]


def compute_areas(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    parsed_df = df.select(*(geometry.parse_polygons(name).alias(name) for name in "ab"))
    edges_df = parsed_df.withColumns(
        {"ea": geometry.edges("a"), "eb": geometry.edges("b")}
    )
    areas = (
        geometry.area("a"),
        geometry.area("b"),
        geometry.intersection_area("ea", "eb"),
    )
    return [tuple(row) for row in edges_df.select(*areas).collect()]


def evaluate_meets_box(spark, cases):
    rows = [(shape, *map(float, box)) for shape, box in cases]
    df = spark.createDataFrame(rows, ["shape", *geometry.WINDOW_COLUMNS])
    parsed_df = df.withColumn("polygons", geometry.parse_polygons("shape"))
    return [
        row[0]
        for row in parsed_df.select(geometry.intersects_bbox("polygons")).collect()
    ]


def test_parses_only_well_formed_non_empty_polygons(spark):
    # These malformed inputs are synthetic.
    invalid = [
        None,
        "",
        "null",
        TRIANGLE[:-1],
        TRIANGLE + " x",
        TRIANGLE + "}",
        TRIANGLE + '],"seal":0} junk',
        f"[{TRIANGLE}]",
        TRIANGLE.replace('"', "'"),
        TRIANGLE.replace("Polygon", "polygon"),
        TRIANGLE.replace("Polygon", "MultiPolygon"),
        TRIANGLE.replace("Polygon", "MultiLineString"),
        polygon(),
        polygon([]),
        polygon([[1]]),
        polygon([[1, None]]),
        polygon([[1, "NaN"]]),
    ]
    boxes = spark.createDataFrame([*invalid, SQUARE_WITH_HOLE], "string").select(
        geometry.parse_bbox_columns("value")
    )
    assert sorted_rows(boxes) == [(None,) * 4] * len(invalid) + [(0, 0, 4, 4)]
    valid = [
        f"\n {TRIANGLE} ",
        polygon([[1, 2, 300]]),
        multipolygon([], [box_ring(0, 0, 1, 1)]),
        '{"note":"Multi","coordinates":[[[1e0,2]]],"type":"Polygon"}',
    ]
    df = spark.createDataFrame([(text,) for text in invalid + valid], "text string")
    parsed_rows = df.where(geometry.parse_polygons("text").isNotNull()).collect()
    assert [row.text for row in parsed_rows] == valid


def test_areas_of_concave_holed_and_multipart_polygons(spark):
    l_shape = [[0, 0], [2, 0], [2, 1], [1, 1], [1, 2], [0, 2], [0, 0]]
    southern_ring = [[-71, -34], [-69, -34], [-70, -32], [-71, -34]]
    cases = {
        (TRIANGLE, polygon([[0, 0], [4, 0], [4, 4], [0, 0]])): (8, 8, 4),
        (TRIANGLE, polygon([[4, 0], [4, 4], [0, 4], [4, 0]])): (8, 8, 0),
        (polygon(l_shape), polygon([[2 - x, 2 - y] for x, y in l_shape])): (3, 3, 2),
        (SQUARE_WITH_HOLE, rectangle(0, 0, 2, 2)): (12, 4, 3),
        (
            multipolygon([box_ring(0, 0, 2, 1)], [box_ring(3, 0, 5, 1)]),
            rectangle(1, 0, 4, 1),
        ): (4, 3, 2),
        (polygon(southern_ring), polygon(southern_ring[::-1])): (2, 2, 2),
    }
    assert compute_areas(spark, list(cases)) == list(cases.values())


def test_intersection_area_and_bbox_predicate_match_clipping(spark):
    rng = random.Random(1)
    shapes = [random_concave_ring(rng, 100, 60, 2) for _ in range(300)]
    corners = [(rng.uniform(97, 101), rng.uniform(57, 61)) for _ in shapes]
    boxes = [
        (x, y, x + rng.uniform(0.1, 3), y + rng.uniform(0.1, 3)) for x, y in corners
    ]
    expected = [
        ring_area(clip(shape, box_ring(*box))) for shape, box in zip(shapes, boxes)
    ]
    geojsons = [polygon(shape) for shape in shapes]
    actual = compute_areas(
        spark, [(geojson, rectangle(*box)) for geojson, box in zip(geojsons, boxes)]
    )
    assert [overlap for _, _, overlap in actual] == pytest.approx(expected, abs=1e-9)
    assert evaluate_meets_box(spark, zip(geojsons, boxes)) == [
        area > 1e-9 for area in expected
    ]


def test_intersects_bbox_includes_boundaries_and_excludes_holes(spark):
    cases = {
        (TRIANGLE, (3, 3, 4, 4)): False,
        (TRIANGLE, (2, 2, 4, 4)): True,
        (TRIANGLE, (4, -1, 5, 1)): True,
        (TRIANGLE, (0.5, 0.5, 1, 1)): True,
        (TRIANGLE, (1, 1, 1, 1)): True,
        (TRIANGLE, (-1, -1, 5, 5)): True,
        (SQUARE_WITH_HOLE, (1.5, 1.5, 2.5, 2.5)): False,
        (SQUARE_WITH_HOLE, (1.5, 1.5, 3, 2.5)): True,
    }
    assert evaluate_meets_box(spark, cases) == list(cases.values())


@pytest.mark.parametrize("shapes_per_row", [dissolve.MAX_SHAPES_PER_ROW, 4])
def test_union_area_matches_inclusion_exclusion(spark, monkeypatch, shapes_per_row):
    monkeypatch.setattr(dissolve, "MAX_SHAPES_PER_ROW", shapes_per_row)
    monkeypatch.setattr(outlines, "MAX_EDGES_PER_SWEEP", 10 * shapes_per_row)
    monkeypatch.setattr(outlines, "MAX_PAIRS_PER_STEP", 5 * shapes_per_row)
    rng = random.Random(2)
    groups = [
        [random_lattice_triangle(rng) for _ in range(rng.randint(1, 7))]
        for _ in range(150)
    ]
    for group in groups[::10]:
        group.append(
            [[2.9 + x / 20, 0.9 + y / 20] for x, y in random_lattice_triangle(rng)]
        )

    def union_area(triangles):
        total = 0
        for size in range(1, len(triangles) + 1):
            for intersection, *others in combinations(triangles, size):
                for other in others:
                    intersection = clip(intersection, other)
                total -= (-1) ** size * ring_area(intersection)
        return total

    rows = [
        (i, polygon(shape[:: rng.choice((1, -1))]))
        for i, g in enumerate(groups)
        for shape in g
    ]
    edge_cases = [
        rows[0],
        (0, None),
        (0, rectangle(9, 9, 9, 10)),
        (0, rectangle(9, 9, 10, 9)),
    ]
    df = spark.createDataFrame(rows + edge_cases, "id int, footprint string")
    areas = [area for _, area in sorted_rows(dissolve.covered_areas(df, ["id"]))]
    assert areas == pytest.approx([union_area(group) for group in groups], abs=1e-9)


def test_bbox_to_wkt_returns_null_for_null_bound(spark):
    df = spark.createDataFrame(
        [(0.0, 1.0, 2.0, 3.0), (0.0, 1.0, None, 3.0)], geometry.BBOX_COLUMNS
    )
    assert [row[0] for row in df.select(geometry.bbox_to_wkt()).collect()] == [
        "POLYGON ((0.0 1.0, 2.0 1.0, 2.0 3.0, 0.0 3.0, 0.0 1.0))",
        None,
    ]


def make_oval_ring(num_vertices, center_x=0.0, wobble=0.0):
    angles = [math.tau * i / num_vertices for i in (*range(num_vertices), 0)]
    return [
        [center_x + (1 + wobble * math.sin(7 * a)) * math.cos(a), math.sin(a)]
        for a in angles
    ]


def test_sweep_line_handles_polygons_too_large_for_pairwise_edge_comparison(spark):
    wavy = make_oval_ring(2_000, 0.4, wobble=0.3)
    convex = make_oval_ring(2_000)
    dense_circles = polygon(make_oval_ring(40_000)), polygon(make_oval_ring(40_000, 1))
    (*_, clipped_area), (*_, lens_area) = compute_areas(
        spark, [(polygon(wavy), polygon(convex)), dense_circles]
    )
    assert clipped_area == pytest.approx(ring_area(clip(wavy, convex)), rel=1e-10)
    assert lens_area == pytest.approx(math.tau / 3 - math.sqrt(3) / 2, rel=1e-7)


def test_inner_box_is_contained_in_polygon(spark):
    rng = random.Random(44)
    rings = [
        box_ring(0, 0, 20, 20),
        *(random_concave_ring(rng, 0, 0, 5) for _ in range(200)),
    ]
    shapes = spark.createDataFrame(
        [(SQUARE_WITH_HOLE,), *((polygon(ring),) for ring in rings)], "shape string"
    )
    inner_box_expr = geometry.inner_box_sql(geometry.ring_segments_sql("polygons"))
    rows = (
        shapes.select(geometry.parse_shape_columns("shape"))
        .selectExpr(inner_box_expr)
        .collect()
    )
    holed_inner_box, *inner_boxes = (row[0] for row in rows)
    assert (holed_inner_box, inner_boxes[0]) == (None, (1, 1, 19, 19))
    pairs = [
        (ring, box_ring(*bounds)) for ring, bounds in zip(rings, inner_boxes) if bounds
    ]
    assert len(pairs) > 50
    assert all(
        ring_area(clip(ring, box)) == pytest.approx(ring_area(box))
        for ring, box in pairs
    )
