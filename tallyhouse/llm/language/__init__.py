"""Train a corpus-wide n-gram language model, stored as a sharded Elias-Fano trie, and score documents with it."""
