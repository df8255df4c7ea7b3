"""Readers: stored tables, landed text lines, and parsers from lines to typed rows."""
