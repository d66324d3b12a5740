"""Jobs over whole warehouses: the daily run, backfills and reports."""
