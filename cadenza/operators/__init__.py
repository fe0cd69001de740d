"""DataFrame -> DataFrame operators: cleaning, staging, joins, de-duplication,
validation, graph and neighbour searches."""
