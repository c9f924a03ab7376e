"""DataFrame-to-DataFrame operators: parsing, windows, ranking, patterns, hierarchy."""
