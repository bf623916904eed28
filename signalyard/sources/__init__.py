"""Typed table readers and parsers for vendor payloads and topic messages."""
