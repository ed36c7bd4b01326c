"""Readers and writers for tables, exports, image files and saved models."""
