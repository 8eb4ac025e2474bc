"""Readers for stored tables and topic envelopes, and the sinks jobs write to."""
