"""Plan bike transfers from critically full to critically empty stations: quantities, sources and truck assignments."""
