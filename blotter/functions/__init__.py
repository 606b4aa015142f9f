"""Column expressions: white space, report keys, years, labels, line splits, counts, dates."""
