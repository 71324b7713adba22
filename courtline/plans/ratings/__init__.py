"""Team ratings and the season forecasts built on them."""
