"""Reports on served predictions, raw network outputs and agent feedback."""
