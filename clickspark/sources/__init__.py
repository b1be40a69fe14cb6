"""Readers, writers and the wire format of the event data."""
