"""Streaming intake of deliveries as they land."""
