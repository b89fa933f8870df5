"""Structured Streaming jobs of the Bronze -> Silver -> Gold flow."""
