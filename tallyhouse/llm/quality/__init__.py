"""Text quality filtering: text metrics, heuristic rules and a trained classifier."""
