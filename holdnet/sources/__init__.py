"""Readers and writers: graph tables, raw registry dumps, text edge lists, storage."""
