"""Reusable DataFrame operators: ranking with ties and top-k, lookup joins with size-checked
broadcasts and forced strategies, nearest site, and exact distance-bounded grid searches."""
