-- uses: response_documents
SELECT response_id, service, target, unnest(elements) AS item,
       unnest(range(len(elements)))::INT AS item_no
FROM (SELECT *, json_extract(items, '$[*]') AS elements
      FROM response_documents WHERE outcome IN ('ok', 'capped'))
