"""Price regression models trained on partitioned data."""
