"""Folders, marker files and intermediate tables on shared cluster storage."""
