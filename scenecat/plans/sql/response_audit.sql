-- uses: response_documents
SELECT response_id, service, outcome,
       if(outcome IN ('ok', 'capped'), json_array_length(items), NULL)::INT AS item_count,
       error_code, deliveries
FROM response_documents
