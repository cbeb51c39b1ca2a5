"""DataFrame transformations. Each processes all input races in a single query plan."""
