"""Patent citation analyses: counts, centrality, graph structure and recommendations."""
