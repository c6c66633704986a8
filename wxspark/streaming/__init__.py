"""Structured Streaming jobs over landing folders of weather and forecast payloads."""
