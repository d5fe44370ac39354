"""Warehouse loads implemented as Structured Streaming queries over files arriving in the landing zone."""
