"""Track offers across loads and compare them across shops. An offer is a product at one URL."""
