"""Hilbert curve keys for spatial clustering: close keys correspond to nearby locations."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def hilbert_key(x: str, y: str, levels: int = 16) -> Column:
    """Compute the Hilbert index of a longitude and latitude on a grid of ``4 ** levels`` cells.

    Each level finds the point's quadrant and reflects the coordinates so that the curve has the
    same orientation there as in the whole grid. Out-of-range coordinates are clamped.
    """
    max_index = (1 << levels) - 1

    def cell_index_sql(coordinate: str, limit: int) -> str:
        scaled = f"(({coordinate}) + {limit}D) / {2 * limit} * {max_index + 1}"
        return f"int(least(greatest({scaled}, 0D), {max_index}D))"

    def next_state_sql(new_x: str, new_y: str, quadrant: int) -> str:
        return f"struct({new_x} AS x, {new_y} AS y, 4 * point.key + {quadrant} AS key)"

    return expr(f"""aggregate(
        sequence({levels - 1}, 0),
        struct({cell_index_sql(x, 180)} AS x, {cell_index_sql(y, 90)} AS y, 0L AS key),
        (point, bit) -> CASE 2 * getbit(point.x, bit) + getbit(point.y, bit)
            WHEN 0 THEN {next_state_sql("point.y", "point.x", 0)}
            WHEN 1 THEN {next_state_sql("point.x", "point.y", 1)}
            WHEN 3 THEN {next_state_sql("point.x", "point.y", 2)}
            ELSE {next_state_sql("~point.y", "~point.x", 3)} END).key""")
