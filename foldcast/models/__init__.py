"""Distributed model training on partitioned data, with cross-validation."""
