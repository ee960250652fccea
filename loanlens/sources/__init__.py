"""Scans, CSV parsing, catalog operations and file sinks."""
