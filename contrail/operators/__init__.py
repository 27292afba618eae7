"""DataFrame-to-DataFrame steps; each returns a lazy plan for Catalyst to optimise."""
