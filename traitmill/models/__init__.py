"""Models that score or cluster entities by their features."""
