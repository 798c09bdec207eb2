"""Product analysis: prices, baskets, duplicate listings and stock."""
