"""Readers of landed tables and extract lines, and the file sinks."""
