"""Graph analysis of the messaging network: sender-receiver pairs and user communities."""
