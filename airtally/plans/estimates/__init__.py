"""Lower-cost approximations using mergeable sketches of bounded size. All rows are still read."""
