"""Table loading, dump parsing and the result stores with their manifest."""
