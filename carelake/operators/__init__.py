"""DataFrame-to-DataFrame operators, grouped by the layer they serve."""
