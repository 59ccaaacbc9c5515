"""Views, reports and chart datasets. Each takes a `Market` and returns a DataFrame."""
