SELECT source_pos, product_id, name, collection
FROM cdse_products WHERE len(string_split(name, '_')) < 6
