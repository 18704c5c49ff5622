"""Incremental table maintenance that writes only changed data instead of doing a full refresh."""
