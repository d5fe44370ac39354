"""Encode text to token ids, decode them, and write them as binary training shards."""
