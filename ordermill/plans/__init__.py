"""Plans: the layers, reports, profiles, rejects and the full refresh, with reference SQL."""
