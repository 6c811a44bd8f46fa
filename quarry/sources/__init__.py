"""Readers and writers: text lines, key/value text output, delimited exports."""
