"""The bronze, silver and gold layers, and the daily pipeline that loads them."""
