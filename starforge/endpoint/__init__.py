"""Extract records for each listing from the figure endpoint's response log."""
