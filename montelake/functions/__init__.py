"""Column functions: keyed draws, geometry and validity predicates, dates and name normalization."""
