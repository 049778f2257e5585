WITH placed AS (
  SELECT *, unnest(range(len(folders))) AS level
  FROM (SELECT *, regexp_extract_all(rel_path, '[^/]*/') || [''] AS folders FROM archive_inventory)
)
SELECT outdir, coalesce(array_to_string(folders[1:level], ''), '') AS folder, level::INT AS depth,
       count(*) AS file_count, count(*) FILTER (size_bytes = 0) AS empty_count,
       sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified
FROM placed GROUP BY ALL
