"""Statistical models that are fitted to the readings and then applied to them."""
