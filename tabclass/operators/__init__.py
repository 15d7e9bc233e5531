"""DataFrame operators: vocabularies, scaling, metrics, profiles, sketches, dedupe, lookups."""
