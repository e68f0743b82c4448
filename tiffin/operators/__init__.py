"""DataFrame-to-DataFrame operators: cleaning, enrichment, rollups, ranking and trends."""
