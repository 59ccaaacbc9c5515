"""Technical indicators and risk metrics computed over each asset's price history."""
