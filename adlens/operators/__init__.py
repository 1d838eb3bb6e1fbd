"""DataFrame-to-DataFrame operators: reports, tags, identity, geo and graph work."""
