-- uses: footprint_geometry
WITH checks AS (
  SELECT 'cdse' AS service, collection AS target, 'unknown_size' AS fifth, [
    len(string_split(name, '_')) < 6,
    (cloud_cover BETWEEN 0 AND 100) IS NOT TRUE,
    NOT readable,
    source_pos > min(source_pos) OVER (PARTITION BY collection, product_id),
    (content_length > 0) IS NOT TRUE] AS failures
  FROM cdse_products JOIN footprint_geometry USING (source_pos)
  UNION ALL
  SELECT 'm2m', dataset, 'unknown_sensor', [
    len(string_split(display_id, '_')) < 3,
    (cloud_cover BETWEEN 0 AND 100) IS NOT TRUE,
    xmin + ymin + xmax + ymax IS NULL,
    source_pos > min(source_pos) OVER (PARTITION BY dataset, display_id),
    split_part(display_id, '_', 1) NOT IN ('LT05', 'LE07', 'LC08', 'LC09')]
  FROM landsat_scenes
)
SELECT service, target, check_name, count(*) FILTER (failed) AS failed_rows, count(*) AS total_rows
FROM (SELECT *, unnest(failures) AS failed,
        unnest(['short_name', 'bad_cloud', 'no_geometry', 'repeated_id', fifth]) AS check_name
      FROM checks)
GROUP BY ALL
