"""Builders for synthetic test rows, geometries and files."""

import json
import math
import random
import struct
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scenecat.missions import SENSOR_DATASETS
from scenecat.sources.tables import SCHEMAS

NOON = datetime(2024, 1, 10, 12, tzinfo=UTC)

LON_LAT_WKT = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
)

Ring = list[list[float]]


def add_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table's directory."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns of a small DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, result.select(*columns or result.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values_of(result: DataFrame, column: str) -> list:
    """Collect one column of a small DataFrame as a sorted list."""
    return [value for (value,) in sorted_rows(result, column)]


def box_ring(west: float, south: float, east: float, north: float) -> Ring:
    """Return a bounding box as a closed counter-clockwise ring."""
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def random_concave_ring(rng: random.Random, x: float, y: float, radius: float) -> Ring:
    """Generate a random concave ring around a point, with random winding order."""
    num_vertices = rng.randint(4, 9)
    angles = [
        (i + 0.8 * rng.random()) * math.tau / num_vertices for i in range(num_vertices)
    ]
    radii = [radius * rng.uniform(0.3, 1) for _ in angles]
    points = [[x + r * math.cos(a), y + r * math.sin(a)] for a, r in zip(angles, radii)]
    return [*points, points[0]][:: rng.choice((1, -1))]


def polygon(*rings: Ring) -> str:
    """Build a GeoJSON Polygon from an exterior ring and its holes."""
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multipolygon(*polygons: list[Ring]) -> str:
    """Build a GeoJSON MultiPolygon."""
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


def rectangle(west: float, south: float, east: float, north: float) -> str:
    """Build a GeoJSON Polygon from a bounding box."""
    return polygon(box_ring(west, south, east, north))


def s2_name(
    baseline="N0500", tile="T32TPS", ron="R022", processed="20240111T000000"
) -> str:
    """Build a Sentinel-2 product name."""
    return f"S2A_MSIL1C_20240110T120000_{baseline}_{ron}_{tile}_{processed}.SAFE"


def landsat_id(
    satellite="LC08", pathrow="001034", tier="T1", processed="20240120"
) -> str:
    """Build a Landsat display ID."""
    return f"{satellite}_L1TP_{pathrow}_20240110_{processed}_02_{tier}"


def product(source_pos: int, **values: object) -> dict:
    """Build a low-cloud Level-1C row over the unit square, a distinct scene per ``source_pos``."""
    return {
        "source_pos": source_pos,
        "product_id": f"p{source_pos}",
        "name": s2_name(ron=f"R{source_pos:03d}"),
        "collection": "SENTINEL-2",
        "product_type": "S2MSI1C",
        "tile_id": "32TPS",
        "cloud_cover": 10.0,
        "sensing_time": NOON,
        "published_at": NOON,
        "modified_at": NOON,
        "content_length": 100,
        "footprint": rectangle(0, 0, 1, 1),
    } | values


def day(days: int) -> date:
    """Return the date ``days`` days after ``NOON``."""
    return NOON.date() + timedelta(days)


def sensed(source_pos: int, days: int, **values: object) -> dict:
    """Build a ``product`` row with a sensing time ``days`` days after ``NOON``."""
    return product(source_pos, sensing_time=NOON + timedelta(days), **values)


def s2_path(source_pos: int) -> str:
    """Return the relative archive path of a ``product``."""
    return "Sentinel2/T32TPS/" + product(source_pos)["name"].replace(".SAFE", ".zip")


def landsat_path(display_id: str) -> str:
    """Return the relative archive path of a scene with the default path/row."""
    return f"Landsat/{display_id[:4]}/001034/{display_id}.tar"


def scene(source_pos: int, display_id: str | None = None, **values: object) -> dict:
    """Build a low-cloud Landsat scene row over the unit square."""
    display_id = display_id or landsat_id(pathrow=f"{source_pos:06d}")
    return {
        "source_pos": source_pos,
        "display_id": display_id,
        "entity_id": f"e{source_pos}",
        "dataset": SENSOR_DATASETS.get(display_id[:4], "landsat_tm_c2_l1"),
        "acquired": NOON.date(),
        "cloud_cover": 10.0,
        **dict(xmin=0.0, ymin=0.0, xmax=1.0, ymax=1.0),
    } | values


def search(search_id: int, service: str = "cdse", **values: object) -> dict:
    """Build a worldwide search row for January 2024."""
    return {
        "search_id": search_id,
        "submitted_at": datetime(2024, 1, 1, tzinfo=UTC),
        "service": service,
        "date_start": date(2024, 1, 1),
        "date_end": date(2024, 2, 1),
    } | values


def feature(
    feature_id: int, aoi_id: str, geometry: str | None, epsg: int | None = 4326
) -> dict:
    """Build an area of interest (AOI) feature row."""
    return {
        "feature_id": feature_id,
        "aoi_id": aoi_id,
        "epsg": epsg,
        "geometry": geometry,
    }


def held(
    rel_path: str, size_bytes: int = 100, outdir: str = "/a", **values: object
) -> dict:
    """Build an archive inventory row."""
    return (
        dict(outdir=outdir, rel_path=rel_path, size_bytes=size_bytes, modified_at=NOON)
        | values
    )


def option(entity_id: str, **values: object) -> dict:
    """Build a download option row for an available bundle."""
    defaults = dict(
        product_id="bundle", available=True, download_system="ls_zip", filesize=100
    )
    return {"entity_id": entity_id} | defaults | values


def record(download_id: int, status: str = "new", **values: object) -> dict:
    """Build an order record row for a download in order 1."""
    order = dict(order_id=1, label="download-LC08", ordered_at=NOON)
    return (
        order
        | dict(download_id=download_id, entity_id=f"e{download_id}", status=status)
        | values
    )


def ticket(download_id: int, poll_no: int | None = 1, **values: object) -> dict:
    """Build a ticket row for a ready download, as returned by polling order 1."""
    poll = dict(order_id=1, label="download-LC08", poll_no=poll_no, seen_at=NOON)
    url = f"https://host.invalid/{download_id}"
    return (
        poll
        | dict(download_id=download_id, entity_id=f"e{download_id}", url=url)
        | values
    )


def replies(
    source_ref: str, *statuses: int | None, body: bytes | None = b"data"
) -> list[dict]:
    """Build the host's responses to successive download attempts for one source."""
    base_row = dict(source_ref=source_ref, service="cdse", replied_at=NOON, body=body)
    return [
        base_row | dict(attempt=n, http_status=s)
        for n, s in enumerate(statuses, start=1)
    ]


def config(**settings: object) -> str:
    """Build a valid JSON config for the AOI ``area``; pass ``...`` to omit a setting."""
    values = {
        "shapefile": "area",
        "output_directory": "/a",
        "date_start": "2024-01-01",
        "date_end": "2024-02-01",
        **dict.fromkeys(("query_landsat", "query_sentinel2"), True),
        **dict.fromkeys(("download_landsat", "download_sentinel2"), True),
        "max_cloudcover": 50,
        **dict.fromkeys(("landsat_satellite", "s2_tile_list", "landsat_tile_list"), []),
    } | settings
    return json.dumps({key: value for key, value in values.items() if value is not ...})


def product_item(
    product_id: str, modified: str = "2024-02-01T00:00:00Z", **fields: object
) -> dict:
    """Build a product item as returned by the Sentinel catalog API."""
    return {
        "Id": product_id,
        "Name": s2_name(),
        "Collection": {"Name": "SENTINEL-2"},
        "ContentDate": {"Start": "2024-01-10T12:00:00.000Z"},
        "ModificationDate": modified,
        "GeoFootprint": json.loads(rectangle(0, 0, 1, 1)),
        "Attributes": [
            {"Name": "productType", "Value": "S2MSI1C"},
            {"Name": "cloudCover", "Value": 5},
        ],
    } | fields


def scene_item(display_id: str, entity_id: str, **fields: object) -> dict:
    """Build a scene item as returned by the Landsat catalog API."""
    return {
        "displayId": display_id,
        "entityId": entity_id,
        "cloudCover": "5.0",
        "temporalCoverage": {"startDate": "2024-01-10 00:00:00"},
        "spatialBounds": json.loads(rectangle(0, 0, 1, 1)),
    } | fields


def response(
    response_id: int, body: object, service: str = "cdse", **values: object
) -> dict:
    """Build a search response row; a body other than a string or None is serialized as JSON."""
    return {
        "response_id": response_id,
        "service": service,
        "target": "S2MSI1C" if service == "cdse" else "landsat_ot_c2_l1",
        "received_at": NOON,
        "http_status": 200,
        "body": body if isinstance(body, str | None) else json.dumps(body),
    } | values


def shapefile(*records: list[Ring] | None, shape_type: int = 5) -> bytes:
    """Encode a ``.shp`` file with one record per list of rings; None becomes a null shape."""
    body = b""
    for record_number, rings in enumerate(records, start=1):
        content = struct.pack("<i", 0)
        if rings is not None:
            offsets = [sum(map(len, rings[:i])) for i in range(len(rings))]
            coords = [value for ring in rings for point in ring for value in point]
            struct_format = f"<i32xii{len(offsets)}i{len(coords)}d"
            content = struct.pack(
                struct_format,
                shape_type,
                len(rings),
                len(coords) // 2,
                *offsets,
                *coords,
            )
        body += struct.pack(">ii", record_number, len(content) // 2) + content
    header = struct.pack(">i20xi", 9994, 50 + len(body) // 2) + struct.pack(
        "<ii64x", 1000, shape_type
    )
    return header + body
