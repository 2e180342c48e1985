"""Readers and writers: declared table schemas, CSV exchange, signature list text
and raw pass-dashboard JSON."""
