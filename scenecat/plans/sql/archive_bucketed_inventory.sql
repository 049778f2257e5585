SELECT * FROM archive_inventory
