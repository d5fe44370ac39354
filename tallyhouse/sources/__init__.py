"""Data sources: the landing zone, relational databases, document exports and the paginated API."""
