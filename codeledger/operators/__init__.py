"""DataFrame operators: key-based merges, version ranking, graph walks and near-duplicate search."""
