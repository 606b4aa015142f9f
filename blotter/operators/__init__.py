"""DataFrame operators the jobs are built from: line views, copy choice, outcomes, aggregates, components."""
