SELECT *, timezone('UTC', sensing_time)::DATE AS day,
       coalesce(cloud_cover >= 0 AND cloud_cover < 20, false) AS clear
FROM cdse_products
WHERE product_type = 'S2MSI1C'
