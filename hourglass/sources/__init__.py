"""Readers for the four input tables, the sheet-style grid scan, and the sinks."""
