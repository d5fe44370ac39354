"""Column functions for money, timestamps, keys and JSON, all independent of the session time zone and ANSI mode."""
