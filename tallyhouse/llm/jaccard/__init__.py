"""Near-duplicate document clustering using an exact Jaccard self-join on word shingles."""
