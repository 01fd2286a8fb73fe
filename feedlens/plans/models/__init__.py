"""Machine learning models of users, posts and traffic, with predictions tested on held-out data."""
