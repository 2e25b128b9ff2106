"""Routing, parsing and auditing of incoming daily files."""
