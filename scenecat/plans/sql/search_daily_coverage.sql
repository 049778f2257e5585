-- uses: cdse_search, footprint_edges
-- As for lost coverage, with the box's top and bottom as two more lines that cover nothing.
WITH results AS (
  SELECT search_id, timezone('UTC', sensing_time)::DATE AS sensing_date, source_pos,
         west, south, east, north, dense_rank() OVER (ORDER BY search_id, sensing_date) AS day_no
  FROM cdse_search JOIN cdse_hits USING (search_id, source_pos) WHERE aoi_id IS NOT NULL
), days AS (
  SELECT * EXCLUDE (source_pos), count(*) AS product_count FROM results GROUP BY ALL
), lines AS MATERIALIZED (
  SELECT day_no, x0, x1, y0, slope, sum(top) AS top
  FROM results JOIN footprint_edges USING (source_pos) WHERE x0 < east AND x1 > west GROUP BY ALL
  UNION ALL SELECT day_no, west, east, unnest([south, north]), 0, 0 FROM days
), cuts AS (
  SELECT day_no, unnest([x0, x1]) AS x FROM lines
  UNION
  SELECT day_no, e.x0 + (f.y0 + f.slope * (e.x0 - f.x0) - e.y0) / nullif(e.slope - f.slope, 0) AS x
  FROM lines e JOIN lines f USING (day_no)
  WHERE x > greatest(e.x0, f.x0) AND x < least(e.x1, f.x1)
), slabs AS (
  SELECT day_no, south, north, x AS lo, lead(x) OVER (PARTITION BY day_no ORDER BY x) AS hi
  FROM cuts JOIN days USING (day_no) WHERE x BETWEEN west AND east
), levels AS (
  SELECT day_no, lo, hi, least(greatest(y0 + slope * ((lo + hi) / 2 - x0), south), north) AS y,
         sum(-top) AS entering
  FROM slabs JOIN lines USING (day_no) WHERE x0 <= lo AND hi <= x1 GROUP BY ALL
), layers AS (
  SELECT day_no, (hi - lo) * (lead(y) OVER up - y) AS area, sum(entering) OVER up AS depth
  FROM levels WINDOW up AS (PARTITION BY day_no, lo ORDER BY y)
), shares AS (
  SELECT *, coalesce(covered, 0) / nullif((east - west) * (north - south), 0) AS share
  FROM days LEFT JOIN (SELECT day_no, sum(area) AS covered FROM layers WHERE depth > 0 GROUP BY ALL)
    USING (day_no)
)
SELECT search_id, sensing_date, product_count, if(share < 1e-6, 0, share) AS covered_share
FROM shares
