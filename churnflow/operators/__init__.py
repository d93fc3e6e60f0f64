"""DataFrame -> DataFrame operators: cleaning, roll-ups, splits, ranking and synthetic logs."""
