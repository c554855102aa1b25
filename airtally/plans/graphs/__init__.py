"""Graph jobs over games and channels, most of which iterate until convergence."""
