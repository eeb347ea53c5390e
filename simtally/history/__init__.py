"""Analytics over the full activation history of all three markets."""
