"""Query plans: the warehouse build and every analytical job on top of it."""
