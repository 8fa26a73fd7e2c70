"""Readers and writers: landed feeds, geolocation CSVs, database imports, table snapshots."""
