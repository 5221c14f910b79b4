"""Plans for turbine fleet analytics and models."""
