"""DataFrame transformations: cleaning, labelling, reports, window metrics and their supporting algorithms."""
