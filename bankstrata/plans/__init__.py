"""The bronze, silver and gold loads, and the entry point that runs them."""
