"""Readers and writers for the telemetry tables."""
