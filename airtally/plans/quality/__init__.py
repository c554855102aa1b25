"""Data quality reports on the inputs, and on why channels are excluded or pooled in scoring."""
