"""Gold layer: dimensions, facts and portfolio reports built from the silver tables."""
