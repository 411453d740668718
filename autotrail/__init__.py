"""autotrail: a Spark engine for classified car listings.

It extracts typed listing records from fetched search-result pages, merges
batches of records (or a file stream of them) into a current-state table and
a price and mileage history, reports on inventory and price changes, and
publishes JSON snapshots and exports. Everything runs as DataFrame jobs.
"""

__version__ = "0.1.0"
