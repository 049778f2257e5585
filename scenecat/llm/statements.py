"""Reference DuckDB SQL for some of the corpus jobs, used by the tests to verify job output."""

from scenecat.llm.queries import BLOCKED_HOSTS, URL_RULES

URL_VERDICTS_SQL = f"""
WITH located AS (
  SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
), rules (rule_host, rule_path, ruling) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, host, path, rule_host || rule_path AS rule,
  coalesce(ruling, if(list_bool_or([ends_with('.' || host, '.' || blocked)
                                    FOR blocked IN {list(BLOCKED_HOSTS)}]),
                      'block', 'allow')) AS verdict
FROM located
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders (filter_order) AS (
  SELECT ''
  UNION ALL
  SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS l (letter)
  WHERE NOT contains(filter_order, letter)
), texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
         regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
  FROM documents
), failures AS (
  SELECT doc_id, part, concat(
    if(len(words) < 50, 'A', ''),
    if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
    if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 5 * length(whole), 'C', ''),
    if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
    if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS failed
  FROM texts
), fates AS (
  SELECT part, filter_order, step::INTEGER AS step, filter_order[step] AS letter, failed,
         quality, toxic,
         coalesce(list_min([n FOR n IN [1, 2, 3, 4, 5]
                            IF contains(failed, filter_order[n])]), 6) AS removed_at
  FROM failures LEFT JOIN labels USING (doc_id), orders, range(1, 6) AS s (step)
  WHERE length(filter_order) = 5
)
SELECT part, filter_order, step,
  count(*) FILTER (removed_at > step) AS kept,
  count(*) FILTER (removed_at = step) AS removed,
  count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
  count(*) FILTER (failed = letter) AS unique_fails,
  count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
  count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost,
  (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step, letter
"""
