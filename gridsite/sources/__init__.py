"""Readers and writers: landed report tables, payloads, lists, job outputs."""
