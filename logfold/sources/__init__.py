"""Readers for tables, text folders, sockets and message feeds, and sinks."""
