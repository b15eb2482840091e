"""Association rule mining over victim attributes and crash factors."""
