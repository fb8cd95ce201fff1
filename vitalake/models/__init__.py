"""Models of life expectancy and its explanatory indicators."""
