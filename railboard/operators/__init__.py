"""``DataFrame -> DataFrame`` steps: cleaning, ordering, routes, pricing, messages and data quality."""
