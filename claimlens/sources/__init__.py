"""Reading deliveries into the raw claim layout, and writing tables atomically."""
