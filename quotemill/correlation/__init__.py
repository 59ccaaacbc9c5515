"""Asset return correlations, within a collection run's watchlist and across the whole market."""
