"""Continuous jobs on Structured Streaming: windowed analytics, alerts, landing, archiving,
change-event logs and the analytics application."""
