"""Business logic for each feed: pure bronze-to-silver and silver-to-gold transformations."""
