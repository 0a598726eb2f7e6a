"""Structured Streaming loads of the operational store."""
