"""Analyses of scores, channels, games and individual broadcasts."""
