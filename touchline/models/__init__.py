"""Models fitted to match results: outcome probabilities, expected goals and team profiles."""
