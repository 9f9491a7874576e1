"""Reports on the value screen, market prices, user portfolios and trading activity."""
