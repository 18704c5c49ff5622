"""Find frequently co-occurring parts and similar inventories."""
