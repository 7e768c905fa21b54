"""DataFrame -> DataFrame operators: filters, windows, running state, rankings, rules."""
