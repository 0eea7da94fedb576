"""Table operators built from DataFrame primitives: filters, samples, estimates, joins, ordering, quantiles."""
