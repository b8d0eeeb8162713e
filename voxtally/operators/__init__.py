"""DataFrame-to-DataFrame operators: tallies, lookups, permissions, listings, scores, the vote fold, change sets."""
