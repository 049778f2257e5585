SELECT DISTINCT entity_id, product_id
FROM download_options WHERE available AND download_system = 'ls_zip'
