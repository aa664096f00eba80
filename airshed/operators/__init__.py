"""DataFrame transformations: merge, clean, model, rollups, reports, profiles, checks."""
