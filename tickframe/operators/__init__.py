"""DataFrame -> DataFrame operators: universe, timeline, training, jumps, options, quality, catalog."""
