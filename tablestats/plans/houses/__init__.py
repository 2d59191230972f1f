"""House sales: cleaning, profiling and price modelling."""
