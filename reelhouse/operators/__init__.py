"""DataFrame -> DataFrame building blocks: bridges, search, feed merge, ordered scans, graphs, request counting."""
