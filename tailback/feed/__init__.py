"""Feed formats: polling URLs, response snapshots and keyed messages."""
