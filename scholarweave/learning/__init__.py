"""Models trained on the graph and the reviews."""
