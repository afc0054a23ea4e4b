"""DataFrame -> DataFrame operators: normalise, fill, reconcile, summarise."""
